"""Runnable jobs and reports: each reads tables from a folder of Parquet
tables (``<name>.parquet``) and returns a DataFrame."""
