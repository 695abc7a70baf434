"""Readers and writers for platform tables, uploaded CSV files, job output, run records and saved models."""
