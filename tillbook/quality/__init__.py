"""Data quality checks for source files before a load and for stored tables after it."""
