"""Predefined queries over a dataset directory, each a function ``(spark, data_dir) -> DataFrame``.

A plan runs a job or an analysis on the dataset's tables and returns the result. Jobs write to a
fresh workspace, so plans never touch production tables. The ``*_sql`` modules provide independent
reference queries in DuckDB SQL; the tests compare each plan's output with its reference query.
"""
