"""Structured Streaming jobs over the occurrence change feed."""
