"""Data sources and sinks for files, messages and tables."""
