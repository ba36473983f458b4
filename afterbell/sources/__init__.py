"""Data sources and sinks: text files in the landing area, Parquet tables and the job status log."""
