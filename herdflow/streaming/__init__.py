"""Structured Streaming jobs. Each job stores its checkpoint and outputs in one folder."""
