"""Predefined queries that run each job against a directory of Parquet tables.

Each query takes ``(spark, sf_dir)`` and returns a DataFrame; ``tillstar.queries.inputs`` lists the tables
expected in ``sf_dir``. All output is written to new scratch directories. Where a result can be expressed in
SQL, ``sql/<name>.sql`` provides a DuckDB reference query, and the tests compare the two.
"""
