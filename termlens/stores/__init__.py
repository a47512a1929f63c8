"""Stored tables updated incrementally from new files, edits and late-arriving data."""
