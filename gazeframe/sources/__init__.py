"""Readers for raw exports and writers for stage tables, CSV files and intermediate results."""
