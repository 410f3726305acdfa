"""Audience queries: size an audience, and measure its overlap with segments.

Two paths answer the same questions:

- from rollups (``audience_estimate``, ``segments_estimate``,
  ``segments_intersection``): the cheap path, reading the small sketch tables;
- from the raw log (``*_raw``): no stored rollup needed; must agree with the
  rollup path.

Semantics worth knowing:

- ads and sites combine with OR: adding a site widens the audience, and a row
  matching both counts once;
- an empty or NULL list matches nothing;
- ``segments_estimate`` adds the measures of every matching segment, so a row
  in two listed segments counts twice, while ``segments_estimate_raw`` counts
  each matching log row once; their reach is the same;
- overlap is between cookie sets: a cookie of the audience is in a segment if
  any of its rows, for any ad or site, lists the segment.

Every query returns a lazy DataFrame.  Estimates are one-row frames; an
audience sketch reaches the segment side as a scalar subquery, computed once
and shipped to every task, so profiling needs no join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachlens.functions.sketches import (
    DEFAULT_LG_K,
    merge_sketches,
    sketch_difference_size,
    sketch_overlap,
    sketch_size,
)
from reachlens.operators.filters import ads_or_sites, any_segment, in_list
from reachlens.operators.rollups import DEFAULT_FAN_IN, MEASURES, packed_rollup, sketch_rollup
from reachlens.operators.segments import explode_segments
from reachlens.util import string_array


def _estimate_columns(echo: list[Column]) -> list[Column]:
    return [
        *echo,
        F.col("cookies_sketch"),
        sketch_size("cookies_sketch").alias("reach"),
        *[F.coalesce(F.col(m), F.lit(0).cast("bigint")).alias(m) for m in MEASURES],
    ]


def _merged(rollup: DataFrame, lg_k: int) -> DataFrame:
    return rollup.agg(
        merge_sketches("cookies_sketch", lg_k).alias("cookies_sketch"),
        *[F.sum(m).alias(m) for m in MEASURES],
    )


def audience_estimate(activity: DataFrame, ads=None, sites=None, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Size the audience of some ads or sites from the activity rollup.

    One row: ``ads, sites`` (the parameters echoed), ``cookies_sketch``,
    ``reach``, ``impressions``, ``clicks``; zeros when nothing matches.  When
    the rollup is a lazy plan over the log, the filter is pushed below the
    aggregate into the scan.
    """
    merged = _merged(activity.filter(ads_or_sites(ads, sites)), lg_k)
    return merged.select(
        *_estimate_columns([string_array(ads).alias("ads"), string_array(sites).alias("sites")])
    )


def audience_estimate_raw(log: DataFrame, ads=None, sites=None, lg_k: int = DEFAULT_LG_K,
                          fan_in: int | None = DEFAULT_FAN_IN) -> DataFrame:
    """``audience_estimate`` straight from the raw log, with no stored rollup."""
    selected = log.filter(ads_or_sites(ads, sites)).select("cookie_id", *MEASURES)
    merged = sketch_rollup(selected, [], lg_k=lg_k, fan_in=fan_in)
    return merged.select(
        *_estimate_columns([string_array(ads).alias("ads"), string_array(sites).alias("sites")])
    )


def segments_estimate(segment_rollup: DataFrame, segments=None, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Size the union of some segments from the segment rollup.

    Measures count once per matching segment: a log row in two listed
    segments adds twice.  A value listed twice in ``segments`` counts once.
    """
    merged = _merged(segment_rollup.filter(in_list("segment", segments)), lg_k)
    return merged.select(*_estimate_columns([string_array(segments).alias("segments")]))


def segments_estimate_raw(log: DataFrame, segments=None, lg_k: int = DEFAULT_LG_K,
                          fan_in: int | None = DEFAULT_FAN_IN) -> DataFrame:
    """Size the union of some segments from the raw log, each matching row counted once."""
    selected = log.filter(any_segment(segments)).select("cookie_id", *MEASURES)
    merged = sketch_rollup(selected, [], lg_k=lg_k, fan_in=fan_in)
    return merged.select(*_estimate_columns([string_array(segments).alias("segments")]))


def intersection(audience: DataFrame, segments: DataFrame) -> DataFrame:
    """Estimated cookies shared by two one-row estimates (any two sketch rows).

    One row with ``overlap``.  The second estimate enters as a scalar
    subquery, so no join is planned.
    """
    other = segments.select("cookies_sketch").scalar()
    return audience.select(sketch_overlap("cookies_sketch", other).alias("overlap"))


def audience_intersection(activity: DataFrame, segment_rollup: DataFrame, ads=None, sites=None,
                          segments=None, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Cookies of the ads-or-sites audience that are in the union of the segments."""
    return intersection(
        audience_estimate(activity, ads, sites, lg_k),
        segments_estimate(segment_rollup, segments, lg_k),
    )


def segments_intersection(segment_rollup: DataFrame, audience: DataFrame) -> DataFrame:
    """Overlap of one audience with every segment of the rollup, zeros included.

    ``audience`` is a one-row estimate (for example ``audience_estimate``).
    Columns ``segment, overlap``, in no set order.
    """
    sketch = audience.select("cookies_sketch").scalar()
    return segment_rollup.select(
        "segment", sketch_overlap("cookies_sketch", sketch).alias("overlap")
    )


def segment_sketches(log: DataFrame, lg_k: int = DEFAULT_LG_K,
                     fan_in: int | None = DEFAULT_FAN_IN) -> DataFrame:
    """Cookie sketch of every segment of the raw log (``segment, cookies_sketch``)."""
    rows = log.select("cookie_id", "segments")
    pairs = explode_segments(rows, ["cookie_id"])
    return packed_rollup(pairs, "segment", measures=(), lg_k=lg_k, fan_in=fan_in)


def segments_intersection_raw(log: DataFrame, ads=None, sites=None, lg_k: int = DEFAULT_LG_K,
                              fan_in: int | None = DEFAULT_FAN_IN) -> DataFrame:
    """``segments_intersection`` straight from the raw log.

    One explode and one grouping build every segment's sketch; the audience
    sketch is a scalar subquery over the same log.  No loop over segments.
    """
    audience = audience_estimate_raw(log, ads, sites, lg_k, fan_in)
    return segments_intersection(segment_sketches(log, lg_k, fan_in), audience)


def segment_profile_sorted(segment_rollup: DataFrame, audience: DataFrame) -> DataFrame:
    """``segments_intersection`` ordered by segment, UTF-8 byte order, NULL first."""
    return segments_intersection(segment_rollup, audience).orderBy(
        F.col("segment").asc_nulls_first()
    )


def audience_exclusion(activity: DataFrame, segment_rollup: DataFrame, ads=None, sites=None,
                       segments=None, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Cookies of an ads-or-sites audience outside the union of some segments.

    One row: ``ads, sites, segments`` echoed, ``reach`` of the audience and
    ``remaining``, its estimated cookies in none of the segments (a Theta
    set difference), as a suppression list is sized.
    """
    audience = audience_estimate(activity, ads, sites, lg_k)
    excluded = segments_estimate(segment_rollup, segments, lg_k).select("cookies_sketch").scalar()
    return audience.select(
        "ads", "sites", string_array(segments).alias("segments"), "reach",
        sketch_difference_size("cookies_sketch", excluded).alias("remaining"),
    )
