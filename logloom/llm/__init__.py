"""Operators that prepare training text: search, deduplication, filters, scoring, packing."""
