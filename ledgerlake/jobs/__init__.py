"""Runnable jobs: each takes a SparkSession and the folder holding the raw tables.

The raw feeds are read from ``{source_dir}/raw_customer.parquet``,
``raw_account.parquet``, ``raw_transactions.parquet`` and
``raw_tran_files.parquet``. Jobs that write put their output in a fresh
folder under ``spark.checkpoint.dir`` and return what they wrote, read back.
"""
