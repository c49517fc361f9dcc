"""Preconfigured entry points for every job, taking a session and `sf_dir`, the dataset directory.

Each runs its job with fixed parameters, publishes to an isolated warehouse under the shared scratch
directory, and returns the published result. Where the result can be expressed in SQL, a constant
next to the function holds the equivalent DuckDB query, and the tests compare the two.
"""
