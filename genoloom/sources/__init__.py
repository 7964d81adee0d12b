"""Readers and writers for tables, CSV and TSV files, call files, models and results."""
