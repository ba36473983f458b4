"""Data quality checks for deliveries, staged events and stored ticks."""
