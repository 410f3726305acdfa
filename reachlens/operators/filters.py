"""Row filters of the audience queries.

Matching is exact: case, spaces and Unicode matter, and NULL never matches.
An empty or NULL list matches nothing.  The predicates are plain ``IN`` and
``arrays_overlap`` expressions, so Catalyst pushes the id filters down to the
Parquet scan (row-group skipping) and below rollup aggregates.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachlens.util import as_list, string_array


def in_list(col: str, values: Iterable[str] | None) -> Column:
    """``col IN (values)``; an empty list is the literal false.

    Repeated values change nothing.  NULL gives NULL, which a filter drops.
    """
    vals = list(dict.fromkeys(as_list(values)))
    if not vals:
        return F.lit(False)
    return F.col(col).isin(vals)


def ads_or_sites(ads: Iterable[str] | None, sites: Iterable[str] | None) -> Column:
    """Rows whose ad is listed OR whose site is listed.

    Adding a site widens the audience; a row matching both counts once.
    """
    return in_list("ad_id", ads) | in_list("site_id", sites)


def any_segment(segments: Iterable[str] | None, col: str = "segments") -> Column:
    """The row's segment array shares at least one element with the list."""
    vals = list(dict.fromkeys(as_list(segments)))
    if not vals:
        return F.lit(False)
    return F.arrays_overlap(F.col(col), string_array(vals))


def filter_ads_or_sites(log: DataFrame, ads=None, sites=None) -> DataFrame:
    """Keep the log rows whose ad_id is in ``ads`` or whose site_id is in ``sites``."""
    return log.filter(ads_or_sites(ads, sites))


def filter_segments(segment_rollup: DataFrame, segments=None) -> DataFrame:
    """Keep the segment rollup rows whose segment is listed (never the NULL segment)."""
    return segment_rollup.filter(in_list("segment", segments))


def filter_any_segment(log: DataFrame, segments=None) -> DataFrame:
    """Keep each log row once if its segment list holds any listed segment."""
    return log.filter(any_segment(segments))
