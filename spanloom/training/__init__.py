"""Model training on labelled spans. Models are tables that Spark fits, saves and applies."""
