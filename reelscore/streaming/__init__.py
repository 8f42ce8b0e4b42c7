"""Structured Streaming jobs that incrementally update tables and metrics as rows arrive.

No job uses a watermark, because data can arrive arbitrarily late. Each job produces the same final
tables regardless of arrival order, micro-batch boundaries and restarts.
"""
