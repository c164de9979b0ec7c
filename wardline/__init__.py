"""Resident extracts, record matching and frailty risk stratification on Apache Spark."""

__version__ = "0.1.0"
