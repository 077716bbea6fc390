"""Readers and writers for tables, CSV downloads, log files and stored results."""
