"""Batch jobs, organized into one package per domain.

In each package, the job modules take DataFrames and output paths, `queries` runs them against a
directory of input tables, and `sql` defines the DuckDB reference queries used by the tests.
"""
