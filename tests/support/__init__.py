"""Synthetic test data, single-machine reference implementations, and result comparison helpers."""
