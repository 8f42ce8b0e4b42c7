"""Metrics for the genre dashboard, computed for all genres or for a single ``genre_id``."""
