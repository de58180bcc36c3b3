"""Jobs over whole tables. Each job takes ``(spark, base_dir)``, where ``base_dir``
holds one parquet dataset per table, and returns its result DataFrame. Where a
job's result can be stated in SQL, the module keeps that statement beside it
as a ``*_SQL`` constant (DuckDB dialect, tables as views under their names)."""
