"""Mergeable distinct-count sketches as Spark columns.

A sketch is a ``binary`` column.  The default family is the Theta sketch
(``theta_*`` built-ins): it stays exact up to ``2**lg_k`` distinct values,
unions without loss and supports intersection, which audience overlap needs.
The HLL family (``hll_*``) is offered for count-only rollups; it is smaller
(about 1 KB at ``lg_k=11``) but cannot intersect and is never exact.

Both families run inside Spark's ``ObjectHashAggregate`` with a partial
(map-side) and a final phase, so no row ever reaches Python.

Identity of values: every non-NULL value is counted by its string form, so
``1`` and ``'1'`` are one value.  Spark's sketches skip the empty string, so
``sketch_key`` maps it to ``chr(0)``; a value that is exactly ``chr(0)`` would
therefore collide with ``''``.  NULL values are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reachlens.util import as_column

#: Default log2 of the nominal entries of a Theta sketch, and of the register
#: count of an HLL sketch: 2**11 = 2048.
DEFAULT_LG_K = 11

#: Serialized empty Theta sketch: the identity of union and the value of a
#: group without any non-NULL id.
EMPTY_THETA = bytes.fromhex("01030300001E0000")

THETA = "theta"
HLL = "hll"


def max_sketch_bytes(lg_k: int = DEFAULT_LG_K) -> int:
    """A safe upper bound of one serialized Theta sketch's size at ``lg_k``.

    A compact sketch keeps at most about ``2**lg_k`` 8-byte hashes plus a
    small header; twice that is allowed for sketches not yet trimmed.
    """
    return 16 * (2 ** lg_k) + 64


def _check_kind(kind: str) -> str:
    if kind not in (THETA, HLL):
        raise ValueError(f"unknown sketch kind {kind!r}; use 'theta' or 'hll'")
    return kind


def sketch_key(col) -> Column:
    """The identity of a value for counting: its string form.

    ``''`` becomes ``chr(0)`` because Spark's sketches ignore empty strings,
    while an empty cookie id is a real cookie.  NULL stays NULL (skipped).
    """
    s = as_column(col).cast("string")
    return F.when(s == F.lit(""), F.lit("\u0000")).otherwise(s)


def sketch_empty() -> Column:
    """The empty Theta sketch as a literal, for ``coalesce`` after outer joins."""
    return F.lit(EMPTY_THETA)


def build_sketch(col, lg_k: int = DEFAULT_LG_K, kind: str = THETA) -> Column:
    """Aggregate: sketch of the distinct values of ``col`` (NULLs skipped).

    A group with no non-NULL value gets the empty sketch, never NULL.
    """
    key = sketch_key(col)
    if _check_kind(kind) == THETA:
        return F.theta_sketch_agg(key, lg_k)
    return F.hll_sketch_agg(key, lg_k)


def merge_sketches(col, lg_k: int = DEFAULT_LG_K, kind: str = THETA) -> Column:
    """Aggregate: union of a column of sketches (NULLs skipped).

    ``lg_k`` must be passed for Theta: the union has its own default and would
    silently downsample larger sketches.  No input gives the empty sketch.
    """
    c = as_column(col)
    if _check_kind(kind) == THETA:
        return F.theta_union_agg(c, lg_k)
    return F.hll_union_agg(c, True)


def sketch_union(a, b, lg_k: int = DEFAULT_LG_K) -> Column:
    """Scalar: union of two Theta sketches; a NULL side counts as empty."""
    return F.theta_union(
        F.coalesce(as_column(a), sketch_empty()),
        F.coalesce(as_column(b), sketch_empty()),
        lg_k,
    )


def sketch_size(col, kind: str = THETA) -> Column:
    """Scalar: estimated distinct count held by a sketch, as ``bigint``.

    NULL in gives NULL out; the empty sketch gives 0.
    """
    c = as_column(col)
    if _check_kind(kind) == THETA:
        est = F.theta_sketch_estimate(c)
    else:
        est = F.hll_sketch_estimate(c)
    return est.cast("bigint")


def sketch_overlap(a, b) -> Column:
    """Scalar: estimated number of values two Theta sketches share.

    A NULL side counts as the empty sketch, so the result is never NULL.
    Symmetric, never negative, never above either side's size, and exact while
    both sides are in exact mode.
    """
    inter = F.theta_intersection(
        F.coalesce(as_column(a), sketch_empty()),
        F.coalesce(as_column(b), sketch_empty()),
    )
    estimate = F.theta_sketch_estimate(inter).cast("bigint")
    sizes = [F.coalesce(sketch_size(s), F.lit(0)) for s in (a, b)]
    return F.least(estimate, *sizes)


def sketch_difference_size(a, b) -> Column:
    """Scalar: estimated number of values of Theta sketch ``a`` that are not in ``b``.

    A NULL side counts as the empty sketch.  Never negative, never above the size of ``a``.
    """
    diff = F.theta_difference(
        F.coalesce(as_column(a), sketch_empty()),
        F.coalesce(as_column(b), sketch_empty()),
    )
    return F.least(F.theta_sketch_estimate(diff).cast("bigint"), F.coalesce(sketch_size(a), F.lit(0)))
