"""Batch jobs, grouped by topic.

Each job takes a SparkSession and the source data directory, and returns a DataFrame. Its other
parameters are optional keyword arguments:

``batch``       the load's id, timestamp and as-of date
``staging``     where to read staging tables; by default they are derived from the sources
``output_dir``  where to write output; defaults to a new directory under the shared directory

The ``.sql`` file next to each job is an equivalent DuckDB query, used as an independent check.
"""
