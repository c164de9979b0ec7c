"""Readers and writers for input tables, delimited files, stored tables and run logs."""
