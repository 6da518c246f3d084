"""Readers for tables, archives, line-delimited records, correction lists and legacy exports."""
