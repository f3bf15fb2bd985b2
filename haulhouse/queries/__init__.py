"""Predefined queries. Each takes a SparkSession and a directory of raw tables and returns a DataFrame.

Queries that write tables use a new lakehouse under `spark.checkpoint.dir`. Each module has a matching
`*_sql.py` with equivalent DuckDB SQL, which the tests use as a reference implementation.
"""
