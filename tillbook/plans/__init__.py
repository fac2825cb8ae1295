"""Analyses of the stored tables, one module per business domain."""
