"""Structured Streaming jobs. Each starts a query and returns it without blocking.

No job uses a watermark: late messages must still be processed, and a second message for the same
file is an update.
"""
