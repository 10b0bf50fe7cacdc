"""Predefined queries that use the default rules. Each takes ``(spark, data_dir)``.

``data_dir`` contains the input tables as ``<name>.parquet``. Queries that write files use a new
scratch directory; the jobs in :mod:`leadloom.plans` take an output path instead.

The companion ``<module>_sql`` modules define equivalent DuckDB SQL, as constants named after the
queries. The tests compare the Spark results against this reference SQL.
"""
