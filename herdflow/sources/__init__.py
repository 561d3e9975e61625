"""Data sources and sinks: tables, logs, topics and the staging area."""
