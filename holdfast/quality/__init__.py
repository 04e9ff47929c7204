"""Data quality: declared column tests, foreign keys and source freshness."""
