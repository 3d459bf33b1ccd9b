"""Batch analytics over the stored event history.

Each module defines DataFrame transformations with parameterized thresholds, followed by query
functions that take ``(spark, data_dir)`` and apply them to the tables in that directory. The
matching ``*_sql`` module provides the DuckDB SQL reference queries that the tests compare against.
"""
