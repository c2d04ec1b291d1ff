"""Sessions, shared scratch space, file access and size checks."""
