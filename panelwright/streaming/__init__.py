"""Structured Streaming jobs over continuously landing bulk records."""
