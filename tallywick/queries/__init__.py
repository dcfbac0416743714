"""Predefined queries. Each takes a SparkSession and the directory containing the app's tables.

They use the dates in ``calendar`` and default settings; call ``plans`` or ``operators`` to override
either. Any files a query writes go to a new directory under ``spark.checkpoint.dir``. The ``_sql``
modules contain equivalent DuckDB SQL, which the tests use as a reference implementation.
"""
