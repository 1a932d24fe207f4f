"""Data models built on stored complaints: staging, marts and report views."""
