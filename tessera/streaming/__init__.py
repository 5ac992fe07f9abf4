"""Structured Streaming jobs over landing folders; see ``tessera.streaming.jobs``."""
