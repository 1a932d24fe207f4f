"""Parquet tables, views and scratch space on the cluster's shared file system."""
