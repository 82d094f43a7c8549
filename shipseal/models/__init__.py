"""Models that are trained on release history, saved, and used to score new data."""
