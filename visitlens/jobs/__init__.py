"""Runnable jobs. Each takes ``(spark, data_dir)``, reads the tables it needs
from ``data_dir`` (``<name>.parquet``) and returns its result DataFrame."""
