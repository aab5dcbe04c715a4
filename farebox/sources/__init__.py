"""Readers: tables in a folder, typed CSV, Parquet file sets and JSON pages."""
