"""Span extraction jobs, both individual stages and the end-to-end pipeline."""
