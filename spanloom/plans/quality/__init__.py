"""Quality evaluation of the models, thresholds and exclusions."""
