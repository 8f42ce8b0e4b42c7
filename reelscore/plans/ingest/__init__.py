"""Ingestion from movie files into the document store: loading, search, album lookup and enrichment."""
