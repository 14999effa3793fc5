"""Predefined queries over a directory of input tables, each a function of ``(spark, data_dir)``.

Queries that write data use a new lake in the session's shared directory. The ``*_sql`` modules
contain the equivalent DuckDB SQL, which the tests use as a reference.
"""
