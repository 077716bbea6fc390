"""Predefined queries over a data directory (see ``sources.tables``), using the default settings.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write tables use a new
directory under ``spark.checkpoint.dir``. Each module has a companion ``<module>_sql`` with equivalent
DuckDB SQL, which the tests use as an independent reference implementation.
"""
