"""Readers and writers: Parquet tables, typed CSV, file selection and stored HTML pages."""
