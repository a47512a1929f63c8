"""Batch jobs that read input paths and publish outputs."""
