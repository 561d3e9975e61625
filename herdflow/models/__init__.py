"""Models trained on readings and the ingest log."""
