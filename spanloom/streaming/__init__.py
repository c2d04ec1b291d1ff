"""Structured Streaming jobs over Parquet files in a landing folder.

A job's `start` returns the running query and its `result` reads its output. Checkpoints and state
are stored under its `root`, so a job restarted with the same root resumes where it left off.
"""
