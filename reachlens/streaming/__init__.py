"""Structured Streaming jobs over the impression log read as a stream."""
