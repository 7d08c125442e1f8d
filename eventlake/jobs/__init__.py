"""Runnable jobs. Each takes a session and a folder holding the tables as one
Parquet file each (``<folder>/<table>.parquet``) and returns a DataFrame.
Jobs that store tables write them under a fresh lake in the folder named by
``spark.checkpoint.dir``."""
