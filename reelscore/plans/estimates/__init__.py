"""Approximate counts and quantiles from mergeable, bounded-size sketches."""
