"""Structured Streaming jobs. Each updates a published table and is safe to stop at any time."""
