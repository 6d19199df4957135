"""Readers for the landed inputs: Parquet tables, topic dumps, text, CSV and edge lists."""
