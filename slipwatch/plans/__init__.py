"""Batch jobs for event search, event loading, intervals, access-log extraction and exports."""
