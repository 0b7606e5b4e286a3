"""Readers and writers for input tables, text files, uploaded files and persisted results."""
