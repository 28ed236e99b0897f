"""Readers and writers for CSV files, catalog tables, relational databases and published results."""
