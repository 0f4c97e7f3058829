"""Predefined queries over a directory of input tables. Each is a function of ``(spark, data_dir)``.

A query that wraps a job runs it against a temporary store and returns the job's output. Each query
module has a matching ``*_sql`` module with equivalent DuckDB SQL, used as the reference in tests.
"""
