"""Batch jobs, grouped by domain.

A job is a function of ``(spark, data_dir)`` that reads the input tables and returns a DataFrame. Most wrap
a DataFrame transformation that can also be used on its own. Jobs that write output take an ``out_dir``;
if it is omitted, they write to a new directory in the shared scratch space.
"""
