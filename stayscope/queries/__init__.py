"""Predefined report queries over a directory of the standard tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Those that also publish tables or
models accept an ``output_dir``, which defaults to a new directory in shared storage.

Each query group has a companion ``*_sql`` module with an independent reference implementation in
plain DuckDB SQL, which the tests compare with the Spark results.
"""
