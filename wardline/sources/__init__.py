"""Readers for the clinical tables, export folders and NDJSON lines."""
