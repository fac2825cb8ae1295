"""I/O for Parquet tables, releases, delivered CSV files, exports and scratch space."""
