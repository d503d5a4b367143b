"""Structured Streaming jobs that keep histories, ledgers and counts current."""
