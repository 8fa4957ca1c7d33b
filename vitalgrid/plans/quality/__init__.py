"""Data quality checks for input files, lookups and stored panels, and dropped-record reports."""
