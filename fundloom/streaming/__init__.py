"""Structured Streaming jobs: confirmations and feed files processed as they arrive."""
