"""Structured Streaming jobs on the live feed.

The feed must be ordered by arrival time. Results are then independent of micro-batch boundaries
and restarts, and match the output of the batch operators on the same rows.
"""
