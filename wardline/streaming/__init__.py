"""Structured Streaming jobs: the event bridge, the ED board, vital trends."""
