"""Data quality checks for the store and its sources."""
