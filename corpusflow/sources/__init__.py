"""Readers and writers: stored tables, text folders, CSV and Parquet stores."""
