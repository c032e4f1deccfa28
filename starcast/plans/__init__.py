"""Batch jobs. Each takes a SparkSession and an input directory, and returns its result as a DataFrame.

Jobs that write tables also take ``output_dir``, which defaults to a new directory under the session's
checkpoint directory. The ``*_sql`` modules hold equivalent reference queries (DuckDB dialect) for the tests.
"""
