"""The nightly load: run the catalog's queries, validate the rows and replace the staging tables."""
