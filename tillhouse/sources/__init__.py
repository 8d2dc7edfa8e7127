"""Readers for input tables, ingested responses and the records they contain."""
