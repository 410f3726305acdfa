"""Every job of the library as a function of (spark, data_dir).

``data_dir`` is a folder holding the tables as ``<name>.parquet``:
``impression_log``, ``ad_catalog``, ``segment_catalog`` and
``audience_requests``.  Each function loads what it needs with the declared
schemas and returns a lazy DataFrame; jobs that store tables write them under
the shared storage root (``spark.checkpoint.dir``), in a fresh folder per run.

Parameters.  Single-audience jobs accept ``ads``, ``sites``, ``segments``
(and ``ad``, ``segment``, ``k``) as keyword arguments.  Left out, they are
taken from the data: the audience of the request with the smallest
``request_id`` among those listing any ad or site, the segments of the request
with the smallest ``request_id`` among those listing any segment, the ad with
the most log rows (ties by ``ad_id``), and the first catalog segment in byte
order.  A list given as None is an empty one.

Tables that grow.  Jobs with a ``table_path`` keep their tables there and go on from
them at the next call; left out, they start anew in a fresh folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlens.operators import audience as aud
from reachlens.operators import filters, rollups, segments
from reachlens.operators import sketch_ops
from reachlens.plans import attribution, bundles
from reachlens.plans import cookies as cookie_plans
from reachlens.plans import erasure
from reachlens.plans import exact as exact_plans
from reachlens.plans import forecast, incremental, profiles, quality, repair, reports, requests, segment_trend
from reachlens.plans import similar_audiences, timeline
from reachlens.streaming import frequency_cap
from reachlens.streaming import rollups as stream_rollups
from reachlens.sources import impression_log as il
from reachlens.sources import rollup_store, tables
from reachlens.sources.storage import new_table_path, storage_root
from reachlens.util import as_list

# ---------------------------------------------------------------------------
# Parameters taken from the data

#: Default of list parameters, as None is an empty list.
FROM_DATA = object()


def _first_request(spark: SparkSession, data_dir: str, condition) -> dict:
    requests = tables.audience_requests(spark, data_dir)
    rows = (
        requests.filter(condition)
        .orderBy("request_id")
        .select("ads", "sites", "segments")
        .limit(1)
        .collect()
    )
    if not rows:
        return {"ads": [], "sites": [], "segments": []}
    row = rows[0]
    return {k: as_list(row[k]) for k in ("ads", "sites", "segments")}


def _nonempty(col: str):
    return F.coalesce(F.size(col), F.lit(0)) > 0


def default_audience(spark: SparkSession, data_dir: str) -> tuple[list[str], list[str]]:
    """Ads and sites of the first request (by request_id) that lists any."""
    req = _first_request(spark, data_dir, _nonempty("ads") | _nonempty("sites"))
    return req["ads"], req["sites"]


def default_segments(spark: SparkSession, data_dir: str) -> list[str]:
    """Segments of the first request (by request_id) that lists any."""
    return _first_request(spark, data_dir, _nonempty("segments"))["segments"]


def busiest_ad(spark: SparkSession, data_dir: str) -> str | None:
    """The non-NULL ad with the most log rows, ties broken by ad_id."""
    log = tables.impression_log(spark, data_dir)
    rows = (
        log.filter(F.col("ad_id").isNotNull())
        .groupBy("ad_id").count()
        .orderBy(F.desc("count"), "ad_id")
        .limit(1).collect()
    )
    return rows[0]["ad_id"] if rows else None


def first_catalog_segment(spark: SparkSession, data_dir: str) -> str | None:
    """The smallest catalog segment name in byte order."""
    row = tables.segment_catalog(spark, data_dir).agg(F.min("segment")).collect()[0]
    return row[0]


def _audience_params(spark, data_dir, ads, sites):
    if ads is FROM_DATA and sites is FROM_DATA:
        return default_audience(spark, data_dir)
    ads, sites = (None if given is FROM_DATA else given for given in (ads, sites))
    return as_list(ads), as_list(sites)


def _segment_params(spark, data_dir, segs):
    return default_segments(spark, data_dir) if segs is FROM_DATA else as_list(segs)


# ---------------------------------------------------------------------------
# Scans and filters


def impression_log_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log under its fixed six-column schema."""
    return il.scan(spark, tables.table_path(data_dir, "impression_log"))


def impression_log_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows coerced as a typed reader does: no NULL ids or segment lists."""
    return il.normalize(impression_log_scan(spark, data_dir))


def impression_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated ingest: curated rows are returned, rejected rows quarantined with a reason."""
    target = new_table_path(spark, "impression_log_ingest")
    il.ingest(spark, tables.table_path(data_dir, "impression_log"), target)
    return il.curated(spark, target)


def filter_ads_or_sites(spark: SparkSession, data_dir: str, ads=FROM_DATA, sites=FROM_DATA) -> DataFrame:
    """Log rows whose ad or site is listed (default: the first request's lists)."""
    ads, sites = _audience_params(spark, data_dir, ads, sites)
    return filters.filter_ads_or_sites(tables.impression_log(spark, data_dir), ads, sites)


def filter_any_segment(spark: SparkSession, data_dir: str, segments=FROM_DATA) -> DataFrame:
    """Log rows listing any of the segments (default: the first request's segments)."""
    segs = _segment_params(spark, data_dir, segments)
    return filters.filter_any_segment(tables.impression_log(spark, data_dir), segs)


def filter_segments(spark: SparkSession, data_dir: str, segments=FROM_DATA) -> DataFrame:
    """Segment rollup rows of the listed segments."""
    segs = _segment_params(spark, data_dir, segments)
    seg = rollups.with_reach(_wanted_segment_rollup(spark, data_dir, segs))
    return filters.filter_segments(seg, segs)


def explode_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per element of each log row's segment list."""
    return segments.explode_segments(tables.impression_log(spark, data_dir))


def distinct_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The set of segment names in the log."""
    return segments.distinct_segments(tables.impression_log(spark, data_dir))


# ---------------------------------------------------------------------------
# Rollups


def _stored_activity(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    path = new_table_path(spark, name)
    rollup = rollups.activity_rollup(tables.impression_log(spark, data_dir), count_rows=True)
    rollup_store.write_activity_log(rollup, path)
    return rollup_store.read_activity_log(spark, path)


def _stored_segments(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    path = new_table_path(spark, name)
    rollup_store.write_segment_log(rollups.segment_rollup(tables.impression_log(spark, data_dir)), path)
    return rollup_store.read_segment_log(spark, path)


def activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad-and-site rollup, stored as a table and read back."""
    return _stored_activity(spark, data_dir, "activity_rollup")


def segment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment rollup, stored as a table and read back."""
    return _stored_segments(spark, data_dir, "segment_rollup")


def activity_log_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """A stored ad-and-site rollup read back with its declared schema."""
    return _stored_activity(spark, data_dir, "activity_log")


def segment_log_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """A stored segment rollup read back with its declared schema."""
    return _stored_segments(spark, data_dir, "segment_log")


def activity_rollup_hll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad-and-site rollup with compact count-only HLL sketches, stored and read back."""
    path = new_table_path(spark, "activity_rollup_hll")
    rollup = rollups.activity_rollup(tables.impression_log(spark, data_dir), kind="hll")
    rollup_store.write_activity_log(rollup, path)
    return rollup_store.read_activity_log(spark, path, kind="hll")


def activity_rollup_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct cookies and sums per (ad_id, site_id)."""
    return rollups.activity_rollup_exact(tables.impression_log(spark, data_dir))


def segment_reach_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct cookies and sums per segment."""
    return rollups.segment_rollup_exact(tables.impression_log(spark, data_dir))


def ad_reach_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct cookies and sums per ad."""
    return rollups.ad_rollup_exact(tables.impression_log(spark, data_dir))


def measure_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impression and click totals of the whole log."""
    return rollups.measure_totals(tables.impression_log(spark, data_dir))


# ---------------------------------------------------------------------------
# Sketch operators


def sketch_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cookie sketch and its estimate per site."""
    return sketch_ops.sketch_build(tables.impression_log(spark, data_dir), "site_id", "cookie_id")


def sketch_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ad-and-site rollup merged into one cookie sketch per ad."""
    activity = rollups.activity_rollup(tables.impression_log(spark, data_dir))
    return sketch_ops.sketch_merge(activity, "ad_id")


def sketch_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """The estimate of every sketch of the stored ad-and-site rollup."""
    return sketch_ops.sketch_sizes(_stored_activity(spark, data_dir, "sketch_size"))


def sketch_overlap(spark: SparkSession, data_dir: str, segment: str | None = None) -> DataFrame:
    """Overlap of every ad-and-site rollup row with one segment's cookies."""
    seg = first_catalog_segment(spark, data_dir) if segment is None else segment
    log = tables.impression_log(spark, data_dir)
    activity = rollups.activity_rollup(log)
    wanted = [seg] if seg is not None else []
    one = filters.filter_segments(aud.segment_sketches(filters.filter_any_segment(log, wanted)), wanted)
    return sketch_ops.sketch_overlaps(activity, one)


def sketch_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad-and-site groups without any non-NULL cookie: their sketch is the empty sketch.

    ``is_empty`` compares the stored bytes with the empty sketch literal, the
    identity of union used to fill missing sketches after outer joins.
    """
    activity = rollups.with_reach(rollups.activity_rollup(tables.impression_log(spark, data_dir)))
    return sketch_ops.empty_sketch_rows(activity)


def sketch_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct campaigns per ad format, counted by the ids' string form."""
    built = sketch_ops.sketch_build(tables.ad_catalog(spark, data_dir), "ad_format", "campaign_id")
    return built.select("ad_format", F.col("reach").alias("campaigns"))


# ---------------------------------------------------------------------------
# Audience queries


def audience_estimate(spark: SparkSession, data_dir: str, ads=FROM_DATA, sites=FROM_DATA) -> DataFrame:
    """Audience of some ads or sites, from the ad-and-site rollup."""
    ads, sites = _audience_params(spark, data_dir, ads, sites)
    return aud.audience_estimate(_wanted_activity_rollup(spark, data_dir, ads, sites), ads, sites)


def audience_estimate_raw(spark: SparkSession, data_dir: str, ads=FROM_DATA, sites=FROM_DATA) -> DataFrame:
    """Audience of some ads or sites, straight from the log."""
    ads, sites = _audience_params(spark, data_dir, ads, sites)
    return aud.audience_estimate_raw(tables.impression_log(spark, data_dir), ads, sites)


def _wanted_activity_rollup(spark: SparkSession, data_dir: str, ads: list[str], sites: list[str]) -> DataFrame:
    """Ad-and-site rollup rows of the wanted ads or sites, built only from their log rows.

    The filter stands below the rollup, so it reaches the scan however many
    merge levels the rollup has.
    """
    log = filters.filter_ads_or_sites(tables.impression_log(spark, data_dir), ads, sites)
    return rollups.activity_rollup(log)


def _wanted_segment_rollup(spark: SparkSession, data_dir: str, segs: list[str]) -> DataFrame:
    """Segment rollup rows of the wanted segments, built only from rows listing one.

    Every (row, element) pair of a wanted segment comes from a row listing
    it, so pre-filtering the log leaves those rollup rows unchanged while the
    explode and the sketches skip every other row.
    """
    log = filters.filter_any_segment(tables.impression_log(spark, data_dir), segs)
    return rollups.segment_rollup(log)


def segments_estimate(spark: SparkSession, data_dir: str, segments=FROM_DATA) -> DataFrame:
    """Union of some segments from the segment rollup, measures once per segment."""
    segs = _segment_params(spark, data_dir, segments)
    return aud.segments_estimate(_wanted_segment_rollup(spark, data_dir, segs), segs)


def segments_estimate_raw(spark: SparkSession, data_dir: str, segments=FROM_DATA) -> DataFrame:
    """Union of some segments from the log, each matching row once."""
    segs = _segment_params(spark, data_dir, segments)
    return aud.segments_estimate_raw(tables.impression_log(spark, data_dir), segs)


def audience_intersection(spark: SparkSession, data_dir: str, ads=FROM_DATA, sites=FROM_DATA,
                          segments=FROM_DATA) -> DataFrame:
    """Cookies of an ads-or-sites audience inside the union of some segments."""
    ads, sites = _audience_params(spark, data_dir, ads, sites)
    segs = _segment_params(spark, data_dir, segments)
    return aud.audience_intersection(
        _wanted_activity_rollup(spark, data_dir, ads, sites), _wanted_segment_rollup(spark, data_dir, segs),
        ads, sites, segs,
    )


def audience_exclusion(spark: SparkSession, data_dir: str, ads=FROM_DATA, sites=FROM_DATA,
                       segments=FROM_DATA) -> DataFrame:
    """Cookies of an ads-or-sites audience outside the union of some segments."""
    ads, sites = _audience_params(spark, data_dir, ads, sites)
    segs = _segment_params(spark, data_dir, segments)
    return aud.audience_exclusion(_wanted_activity_rollup(spark, data_dir, ads, sites),
                                  _wanted_segment_rollup(spark, data_dir, segs), ads, sites, segs)


def _profile_inputs(spark, data_dir, ads, sites):
    ads, sites = _audience_params(spark, data_dir, ads, sites)
    audience = aud.audience_estimate(_wanted_activity_rollup(spark, data_dir, ads, sites), ads, sites)
    return rollups.segment_rollup(tables.impression_log(spark, data_dir)), audience


def segments_intersection(spark: SparkSession, data_dir: str, ads=FROM_DATA, sites=FROM_DATA) -> DataFrame:
    """Overlap of an audience with every segment of the log, from rollups."""
    seg, audience = _profile_inputs(spark, data_dir, ads, sites)
    return aud.segments_intersection(seg, audience)


def segments_intersection_raw(spark: SparkSession, data_dir: str, ads=FROM_DATA, sites=FROM_DATA) -> DataFrame:
    """Overlap of an audience with every segment, straight from the log."""
    ads, sites = _audience_params(spark, data_dir, ads, sites)
    return aud.segments_intersection_raw(tables.impression_log(spark, data_dir), ads, sites)


def segment_profile_sorted(spark: SparkSession, data_dir: str, ads=FROM_DATA, sites=FROM_DATA) -> DataFrame:
    """An audience's segment profile, sorted by segment for presentation."""
    seg, audience = _profile_inputs(spark, data_dir, ads, sites)
    return aud.segment_profile_sorted(seg, audience)


# ---------------------------------------------------------------------------
# Batch requests



def _log(spark, data_dir):
    return tables.impression_log(spark, data_dir)


def audience_estimate_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reach and measures of every audience request's ads or sites."""
    log = _log(spark, data_dir)
    return requests.audience_estimate_batch(tables.audience_requests(spark, data_dir),
                                            rollups.activity_rollup(log))


def segments_estimate_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request's segments union from the segment rollup."""
    log = _log(spark, data_dir)
    return requests.segments_estimate_batch(tables.audience_requests(spark, data_dir),
                                            rollups.segment_rollup(log))


def segments_estimate_raw_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request's segments union from the log, each matching row once."""
    return requests.segments_estimate_raw_batch(tables.audience_requests(spark, data_dir), _log(spark, data_dir),
                                                _stored_segments(spark, data_dir, "segment_rollup"))


def audience_intersection_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request's audience inside the union of its segments, estimated."""
    log = _log(spark, data_dir)
    seg = _stored_segments(spark, data_dir, "segment_rollup")
    return requests.audience_intersection_batch(tables.audience_requests(spark, data_dir), rollups.activity_rollup(log), seg)


def audience_exclusion_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request's audience outside the union of its segments, estimated."""
    log = _log(spark, data_dir)
    seg = _stored_segments(spark, data_dir, "segment_rollup")
    return requests.audience_exclusion_batch(tables.audience_requests(spark, data_dir), rollups.activity_rollup(log), seg)


def audience_profile_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request's audience against every segment of the stored segment rollup."""
    log = _log(spark, data_dir)
    seg = _stored_segments(spark, data_dir, "segment_rollup")
    return requests.audience_profile_batch(tables.audience_requests(spark, data_dir),
                                           rollups.activity_rollup(log), seg)


def audience_intersection_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact audience, segment reach and overlap per request."""
    return exact_plans.audience_intersection_exact(tables.audience_requests(spark, data_dir),
                                                   _log(spark, data_dir))


def top_segments_per_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's ten segments sharing the most cookies with its audience."""
    return exact_plans.top_segments_per_request(tables.audience_requests(spark, data_dir),
                                                _log(spark, data_dir))


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests checked against the ad and segment catalogs."""
    return quality.request_validation(tables.audience_requests(spark, data_dir),
                                      tables.ad_catalog(spark, data_dir), tables.segment_catalog(spark, data_dir))


# ---------------------------------------------------------------------------
# Reports


def ad_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reach, measures and average frequency of every ad."""
    return reports.ad_reach(_log(spark, data_dir))


def reach_accuracy_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch reach against exact reach for every ad."""
    return reports.reach_accuracy_audit(_log(spark, data_dir))


def site_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reach and measures of every site."""
    return reports.site_reach(_log(spark, data_dir))


def campaign_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reach and measures of every catalog campaign."""
    return reports.campaign_reach(_log(spark, data_dir), tables.ad_catalog(spark, data_dir))


def campaign_incremental_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalog campaign's cookies that its advertiser's other campaigns do not reach."""
    return reports.campaign_incremental_reach(_log(spark, data_dir), tables.ad_catalog(spark, data_dir))


def advertiser_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reach and measures of every advertiser."""
    return reports.advertiser_reach(_log(spark, data_dir), tables.ad_catalog(spark, data_dir))


def reach_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reach by ad and site with every subtotal."""
    return reports.reach_cube(rollups.activity_rollup(_log(spark, data_dir)))


def category_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reach of every taxonomy category."""
    return reports.category_reach(rollups.segment_rollup(_log(spark, data_dir)),
                                  tables.segment_catalog(spark, data_dir))


def segment_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions, clicks and click-through rate of every segment."""
    return reports.segment_ctr(_log(spark, data_dir))


def top_sites_by_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ad's five sites with the most distinct cookies."""
    return reports.top_sites_by_reach(_log(spark, data_dir))


def ad_frequency_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cookies per impression-frequency bucket for every ad."""
    return reports.ad_frequency_distribution(_log(spark, data_dir))


# ---------------------------------------------------------------------------
# Profiles and exact planning tools


def _segment_sketches_stored(spark, data_dir):
    return _stored_segments(spark, data_dir, "segment_rollup")


def campaign_segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every campaign's audience against every segment."""
    return profiles.campaign_segment_profile(_log(spark, data_dir), tables.ad_catalog(spark, data_dir),
                                             _segment_sketches_stored(spark, data_dir))


def ad_segment_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ad's audience against every segment."""
    return profiles.ad_segment_overlap(_log(spark, data_dir), _segment_sketches_stored(spark, data_dir))


def segment_pair_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cookies shared by every pair of segments."""
    return profiles.segment_pair_overlap(_segment_sketches_stored(spark, data_dir))


def ad_pair_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audience duplication of every two ads of one campaign."""
    return profiles.ad_pair_overlap(_log(spark, data_dir), tables.ad_catalog(spark, data_dir))


def exclusive_ad_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each catalog ad's cookies that no other ad of its campaign reached."""
    return exact_plans.exclusive_ad_reach(_log(spark, data_dir), tables.ad_catalog(spark, data_dir))


def segment_composition(spark: SparkSession, data_dir: str, ads=FROM_DATA, sites=FROM_DATA) -> DataFrame:
    """Share and affinity index of an audience in every segment."""
    ads, sites = _audience_params(spark, data_dir, ads, sites)
    return exact_plans.segment_composition(_log(spark, data_dir), ads, sites)


def greedy_segment_selection(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k segments that together cover the most cookies, picked greedily."""
    storage_root(spark)
    return exact_plans.greedy_segment_selection(spark, _log(spark, data_dir), k)


def site_reach_curve(spark: SparkSession, data_dir: str, ad: str | None = None) -> DataFrame:
    """Reach curve of one ad over its sites (default: the busiest ad)."""
    ad = busiest_ad(spark, data_dir) if ad is None else ad
    return exact_plans.site_reach_curve(_log(spark, data_dir), ad if ad is not None else "")


# ---------------------------------------------------------------------------
# Time


def daily_ad_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reach and measures of every ad per event day."""
    return timeline.daily_ad_reach(_log(spark, data_dir))


def cumulative_ad_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running reach of every ad by event day."""
    return timeline.cumulative_ad_reach(_log(spark, data_dir))


def rolling_7day_ad_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day rolling reach of every ad."""
    return timeline.rolling_7day_ad_reach(_log(spark, data_dir))


def weekly_segment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment reach and measures per ISO week of event time."""
    return timeline.weekly_segment_rollup(_log(spark, data_dir))


def segment_reach_trend(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Week-over-week change of every segment's reach.

    ``table_path`` keeps the weekly sketches between runs; each run then reads
    only what the log gained since the last one.
    """
    path = table_path or new_table_path(spark, "segment_weeks")
    segment_trend.update_weeks(spark, _log(spark, data_dir), path)
    return segment_trend.segment_reach_trend(segment_trend.read_weeks(spark, path))


def late_arrival_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late-arriving rows per event day."""
    return timeline.late_arrival_summary(_log(spark, data_dir))


# ---------------------------------------------------------------------------
# Data quality


def unknown_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment names missing from the taxonomy."""
    return quality.unknown_segments(_log(spark, data_dir), tables.segment_catalog(spark, data_dir))


def orphan_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad ids missing from the catalog."""
    return quality.orphan_ads(_log(spark, data_dir), tables.ad_catalog(spark, data_dir))


def duplicate_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact copies and redeliveries in the log."""
    return quality.duplicate_rows_report(_log(spark, data_dir))


def impression_log_repair(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """The log with repaired names and each delivery once, written as a table in order of arrival.

    Name ``table_path`` ``<folder>/impression_log.parquet`` and put the catalogs beside
    it, and every other job can read that folder.
    """
    log = repair.repaired_log(_log(spark, data_dir), tables.ad_catalog(spark, data_dir), tables.segment_catalog(spark, data_dir))
    return _stored(spark, log.repartitionByRange("ingest_time").sortWithinPartitions("ingest_time"), "impression_log", table_path)


# ---------------------------------------------------------------------------
# Single cookies


def _stored(spark: SparkSession, df: DataFrame, name: str, table_path: str | None = None) -> DataFrame:
    """``df`` written as a new table and read back."""
    path = table_path or new_table_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def busiest_cookies(spark: SparkSession, data_dir: str, n: int = 5) -> list[str]:
    """The cookies with the most log rows, ties broken by id."""
    counts = _log(spark, data_dir).filter("cookie_id is not null").groupBy("cookie_id").count()
    return [row[0] for row in counts.orderBy(F.desc("count"), "cookie_id").limit(n).collect()]


def cookie_profile(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """One profile per cookie, written as a table."""
    profiles = cookie_plans.cookie_profiles(_log(spark, data_dir), tables.segment_catalog(spark, data_dir))
    return _stored(spark, profiles, "cookie_profile", table_path)


def lookalike_audience(spark: SparkSession, data_dir: str, ads=FROM_DATA, sites=FROM_DATA) -> DataFrame:
    """Every cookie outside an audience, scored by how much its segments resemble the audience's."""
    ads, sites = _audience_params(spark, data_dir, ads, sites)
    return cookie_plans.lookalike_scores(_stored(spark, cookie_plans.lookalike_cookies(_log(spark, data_dir), ads, sites), "cookie_sets"))


def segment_bundles(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Every set of segments that enough cookies carry together, and how far beyond chance."""
    sets = cookie_plans.cookie_sets(_log(spark, data_dir), F.lit(False)).select("segment_set")
    return bundles.segment_bundles(_stored(spark, sets, "segment_sets"), min_share)


def similar_audience_pairs(spark: SparkSession, data_dir: str, min_similarity: float = 0.05) -> DataFrame:
    """Ads of different campaigns that reach much the same cookies."""
    ads = tables.ad_catalog(spark, data_dir)
    seen = _stored(spark, similar_audiences.ad_cookies(_log(spark, data_dir), ads), "ad_cookies")
    return similar_audiences.similar_audience_pairs(seen, ads, min_similarity)


def click_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks of every ad, and the credit it gets for all clicks that it prepared."""
    return attribution.click_attribution(_log(spark, data_dir), tables.ad_catalog(spark, data_dir))


def reach_forecast(spark: SparkSession, data_dir: str, start: dt.date = dt.date(2026, 3, 2), today: dt.date = dt.date(2026, 3, 23),
                   end: dt.date = dt.date(2026, 3, 30)) -> DataFrame:
    """Reach of every campaign so far, and the reach expected at the end of its flight."""
    return forecast.reach_forecast(_log(spark, data_dir), tables.ad_catalog(spark, data_dir), start, today, end)


def invalid_traffic_report(spark: SparkSession, data_dir: str, limit: int = 1000, table_path: str | None = None) -> DataFrame:
    """Each campaign's delivery with and without cookies too active to be people; ``table_path`` gets those cookies."""
    log = _log(spark, data_dir)
    suspects = _stored(spark, cookie_plans.suspect_cookies(log, limit), "suspect_cookies", table_path)
    return cookie_plans.campaign_traffic(log, tables.ad_catalog(spark, data_dir), suspects)


def cookie_erasure(spark: SparkSession, data_dir: str, cookies=FROM_DATA, table_path: str | None = None) -> DataFrame:
    """Erase cookies (default: the five busiest) from the stored log and rollups; returns the ad-and-site rollup.

    The log is stored at ``table_path`` first if nothing is there yet.
    """
    path = table_path or new_table_path(spark, "erasable_log")
    cookies = busiest_cookies(spark, data_dir) if cookies is FROM_DATA else cookies
    erasure.store_log(spark, _log(spark, data_dir), path)
    erasure.erase_cookies(spark, path, cookies)
    return erasure.read_rollup(spark, path)


# ---------------------------------------------------------------------------
# Incremental and streaming


def incremental_rollup_merge(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """The activity rollup, kept in a stored table that each run adds the new ingest days to."""
    path = table_path or new_table_path(spark, "incremental_rollup")
    return incremental.incremental_rollup_merge(spark, _log(spark, data_dir), path)


def audience_request_service(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Nightly run: add new ingest days to both stored rollups, then answer every request from these alone."""
    path = table_path or new_table_path(spark, "rollups")
    incremental.apply_days(spark, _log(spark, data_dir), path)
    return requests.request_answers(
        tables.audience_requests(spark, data_dir), incremental.read_rollup(spark, path, incremental.ACTIVITY),
        incremental.read_rollup(spark, path, incremental.SEGMENTS))


def streaming_activity_rollup(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """The activity rollup maintained from the log read as a stream."""
    path = table_path or new_table_path(spark, "streaming_rollup")
    return stream_rollups.streaming_activity_rollup(spark, tables.table_path(data_dir, "impression_log"), path)


def hourly_reach_stream(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Hourly reach per ad from the log read as a stream, late rows bounded."""
    path = table_path or new_table_path(spark, "hourly_reach")
    return stream_rollups.hourly_reach_stream(spark, tables.table_path(data_dir, "impression_log"), path)


def frequency_cap_stream(spark: SparkSession, data_dir: str, cap: int = 10, table_path: str | None = None) -> DataFrame:
    """Cookies that a campaign showed more than ``cap`` impressions in a day, reported while the log streams in."""
    path = table_path or new_table_path(spark, "frequency_cap")
    return frequency_cap.frequency_cap_stream(
        spark, tables.table_path(data_dir, "impression_log"), tables.ad_catalog(spark, data_dir), path, cap)
