"""Load delivered CSV files into typed tables that satisfy their declared constraints."""
