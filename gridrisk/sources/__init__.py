"""Readers and writers: parquet tables, CSV files and spreadsheet workbooks."""
