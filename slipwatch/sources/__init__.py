"""Readers for the hospital's source tables and storage for the results."""
