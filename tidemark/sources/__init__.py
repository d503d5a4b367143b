"""Readers for change logs and landed JSON files."""
