"""Readers for the incident extracts and lookup tables, and the typed incident table."""
