"""Structured Streaming jobs over the line feed: clean lines, revenue, customer state, audit."""
