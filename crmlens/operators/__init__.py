"""Reusable DataFrame -> DataFrame building blocks."""

from crmlens.operators.relational import distinct_keys, latest_per_key, rank_within, restrict_to_keys

__all__ = ["distinct_keys", "latest_per_key", "rank_within", "restrict_to_keys"]
