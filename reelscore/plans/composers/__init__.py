"""Composer analytics: career summaries, entity resolution and the collaboration graph."""
