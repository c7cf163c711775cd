"""Bloom filters that the corpus operators use to prefilter most texts before a shuffle."""

from tellsign.operators.bloom import (
    MAX_FILTER_WORDS,
    split_possible_members,
    split_possible_repeats,
)

__all__ = ["MAX_FILTER_WORDS", "split_possible_members", "split_possible_repeats"]
