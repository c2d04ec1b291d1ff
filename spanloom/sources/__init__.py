"""Readers and writers: warehouse tables, comment files, settings, run folders and stored tables."""
