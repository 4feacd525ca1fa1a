"""Standalone queries for each pipeline step, to trace why a row was included or excluded."""
