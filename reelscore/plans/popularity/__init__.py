"""Catalog-wide analyses of how soundtrack popularity relates to movie attributes."""
