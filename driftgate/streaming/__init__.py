"""Streaming checks that incrementally update a stored table.

These jobs do not set a watermark, so late data is never dropped. Results are independent of
arrival order, micro-batch boundaries and restarts.
"""
