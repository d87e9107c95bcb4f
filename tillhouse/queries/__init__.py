"""Prebuilt jobs and reports over a directory of raw Parquet tables.

Each query takes `(spark, data_dir)` and returns a DataFrame with monetary columns as doubles. Queries
that write tables use `output_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
The accompanying `.sql` files are independent reference implementations in DuckDB SQL.
"""
