"""Readers for archived tables, raw files and streaming file sources."""
