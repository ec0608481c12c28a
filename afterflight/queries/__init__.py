"""Predefined queries over the standard campaign tables.

Every query takes a SparkSession and the directory containing the tables, and returns a DataFrame. Queries that can
be expressed in plain SQL have a ``*_SQL`` constant with the DuckDB equivalent, and the tests compare the two.
"""
