"""Structured Streaming jobs: the payment change stream."""
