"""Runnable jobs: each reads the stored tables of a data folder and returns its result
as a DataFrame. ``data_dir`` holds ``plays.parquet``, ``changelog_messages.parquet``,
``serving_counts.parquet`` and ``offset_ledger.parquet``."""
