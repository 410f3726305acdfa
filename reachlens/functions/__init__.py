"""Column expressions and aggregates over distinct-count sketches."""

from reachlens.functions.sketches import (
    DEFAULT_LG_K,
    EMPTY_THETA,
    build_sketch,
    merge_sketches,
    sketch_difference_size,
    sketch_empty,
    sketch_key,
    sketch_overlap,
    sketch_size,
    sketch_union,
)

__all__ = [
    "DEFAULT_LG_K",
    "EMPTY_THETA",
    "build_sketch",
    "merge_sketches",
    "sketch_difference_size",
    "sketch_empty",
    "sketch_key",
    "sketch_overlap",
    "sketch_size",
    "sketch_union",
]
