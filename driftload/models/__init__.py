"""Lightweight models that repair or validate the feed. All are trained and applied on Spark."""
