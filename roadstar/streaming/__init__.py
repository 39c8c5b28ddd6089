"""Structured Streaming jobs over the weather log and the count rows."""
