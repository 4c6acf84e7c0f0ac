"""Exact substring deduplication using a distributed sparse suffix array."""

from gaugeworks.llm.suffixes.dedup import remove_repeats

__all__ = ["remove_repeats"]
