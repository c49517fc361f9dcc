"""Sinks for published tables, CSV exports and raw buckets. Nothing is overwritten in place."""
