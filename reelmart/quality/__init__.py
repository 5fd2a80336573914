"""Data quality checks for the catalogue's key, range and type constraints, which Parquet does not enforce."""
