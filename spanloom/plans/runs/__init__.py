"""Jobs that process run requests and keep the stored results up to date."""
