"""Reusable DataFrame operators: deduplication, lookups, flattening, windows,
matching, graph components, change detection, incremental merges and checks."""
