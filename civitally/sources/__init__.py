"""Data sources and interchange formats: paginated HTTP responses, JSON files and Parquet."""
