"""Readers and writers: the project's Parquet tables, JSON Lines, CSV and JSON documents."""
