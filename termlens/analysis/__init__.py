"""Analyses of a corpus or its term counts, built on `termlens.operators`."""
