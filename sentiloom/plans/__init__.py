"""Ready-made jobs.  Each takes ``(spark, data_dir)``, reads the input tables
(``<data_dir>/<table>.parquet``) and returns a DataFrame."""
