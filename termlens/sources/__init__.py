"""Readers and writers for review files, stopword lists, tables and published results."""
