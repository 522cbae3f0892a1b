"""Tallyard: staging, validating and analysing a broker's commission data on Spark."""

__version__ = "0.1.0"
