"""Predefined queries over the platform tables. Each is a function of ``(spark, data_dir)``.

Where a query can be expressed in SQL, a constant next to the function holds the equivalent DuckDB SQL, and the tests
compare the two results. Queries that write files use a new directory under ``spark.checkpoint.dir``.
"""
