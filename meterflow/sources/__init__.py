"""Readers and writers: raw tables, CSV, JSON and Parquet round trips, stored tables."""
