"""Readers: stored tables, fetched feeds, file exports."""
