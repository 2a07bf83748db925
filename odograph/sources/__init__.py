"""Readers and writers for Parquet, CSV and JDBC."""
