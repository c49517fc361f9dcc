"""Data sources: raw CSV uploads, stored datasets and external Parquet directories."""
