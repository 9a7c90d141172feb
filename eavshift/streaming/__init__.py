"""Structured Streaming jobs over the attribute change feed and the ID map."""
