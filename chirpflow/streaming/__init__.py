"""Structured Streaming jobs: status relay, stream scoring and windowed counts."""
