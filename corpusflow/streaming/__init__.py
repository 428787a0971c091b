"""Structured Streaming jobs over arriving transcript deliveries."""
