"""Readers and writers for tables and their raw delimited source files."""
