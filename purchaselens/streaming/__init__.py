"""Structured Streaming jobs over the extract feeds, and incremental mart upkeep."""
