"""Readers for the warehouse, the CRM export and historical load metrics."""
