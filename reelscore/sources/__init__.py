"""Readers for the input collections and writers for the tables that the jobs maintain."""
