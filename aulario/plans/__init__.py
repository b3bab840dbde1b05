"""Runnable jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

Jobs that write output also take an ``output_dir``, which defaults to a new directory in the shared
scratch area. The ``*_sql`` modules define equivalent queries in DuckDB SQL, and the tests compare
the results of both implementations.
"""
