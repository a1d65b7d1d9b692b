"""Batch jobs.

Every job takes a SparkSession and a source, and returns a DataFrame. Jobs that write tables also
take a ``target`` warehouse or namespace. Without one, they do a trial run in a scratch warehouse.

Where a job can be expressed in SQL, ``<job>.sql`` next to its module holds the DuckDB reference
query. It documents the job, and the tests compare the job's output against it.
"""
