"""Model training, scoring and persistence."""
