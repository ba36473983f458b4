"""Statistical models trained on tick data."""
