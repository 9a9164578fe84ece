"""Predefined queries over a directory of input tables, each a function of `(spark, data_dir)`.

Queries that write tables use a new lakehouse in the shared scratch space. Each module has a
companion module with equivalent DuckDB SQL, which the tests use as a reference.
"""
