"""Readers and writers: tables, raw snapshot files and the processed history."""
