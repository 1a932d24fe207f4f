"""Reusable DataFrame transformations: cleaning, deduplication, joins, ranking and geometry."""
