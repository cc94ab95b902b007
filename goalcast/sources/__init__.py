"""Readers and writers: Parquet tables, league CSV files, JSON requests, job outputs and saved models."""
