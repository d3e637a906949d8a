"""Predefined queries over a directory of input tables.

Each query is a function of ``(spark, data_dir)``. Where the result can be expressed in SQL, an equivalent DuckDB
statement is defined next to the function as ``<FUNCTION_NAME>_SQL``; the tests compare the two.
"""
