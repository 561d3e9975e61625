"""Batch jobs that write tables, logs and files."""
