"""Operational reports on loads, built from their metrics documents and the execution log."""
