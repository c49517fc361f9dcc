"""Batch jobs: each reads its input, validates it and publishes tables."""
