"""Predefined queries that run a job on the standard tables of a data directory.

Each takes `(spark, data_dir)` and returns a DataFrame. Any data it writes goes to a new directory
under `spark.checkpoint.dir`. Where the result can be expressed in SQL, a constant next to the query
holds an independent DuckDB reference implementation, and the tests compare the two results.
"""
