"""Reusable DataFrame operators: row picking, top-k, slices and gains."""

from trendlens.operators.picking import pick_first, top_k, top_k_per_group

__all__ = ["pick_first", "top_k", "top_k_per_group"]
