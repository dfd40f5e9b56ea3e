"""Sinks for downstream consumers: text, CSV and JSON files, and messages."""
