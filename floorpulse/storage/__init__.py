"""Parquet outputs that stay consistent across job failures and restarts."""
