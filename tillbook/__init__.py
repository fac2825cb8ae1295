"""Tillbook: load, validate and analyse a retail chain's data on Apache Spark."""

__version__ = "0.1.0"
