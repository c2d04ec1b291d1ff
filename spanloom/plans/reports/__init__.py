"""Reports on comment content by theme and organisation."""
