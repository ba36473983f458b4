"""Batch jobs: extract, load, report, the nightly pipeline that runs them, and table maintenance."""
