"""Readers for export files, feeds, rule files, labels and Parquet tables."""
