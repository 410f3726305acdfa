"""Answer a whole table of audience requests in one job.

A request names ``ads``, ``sites`` and ``segments`` lists (NULL means empty,
repeats count once, matching is exact).  Each job explodes the request lists
into (request, key) rows and joins them to a rollup, so the work is one
distributed join and one grouping per request, never a loop on the driver.

Every request gets a result row even when nothing matches: each job adds one
"seed" row per request with a NULL sketch and NULL measures to the rows it
groups, which costs no join back to the request table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachlens.functions.sketches import (
    DEFAULT_LG_K,
    max_sketch_bytes,
    merge_sketches,
    sketch_difference_size,
    sketch_overlap,
    sketch_size,
)
from reachlens.operators.rollups import MEASURES
from reachlens.operators.rollups import segment_rollup as rollup_of_segments
from reachlens.plans import cookie_blocks
from reachlens.util import checked_broadcast, clean_list

#: Most bytes of segment sketches broadcast to every task of a profile; the
#: segment vocabulary is a taxonomy plus its dirty variants, far below this.
MAX_BROADCAST_BYTES = 256 * 1024 * 1024
#: Most different listed ads and sites that are sent to every task to leave the others out early.
LISTED_KEYS = 1_000_000


def broadcast_rows(lg_k: int = DEFAULT_LG_K, max_bytes: int = MAX_BROADCAST_BYTES) -> int:
    """Most sketch rows that fit in ``max_bytes`` at the largest sketch size."""
    return max(1, max_bytes // max_sketch_bytes(lg_k))


def clean_requests(requests: DataFrame) -> DataFrame:
    """``request_id`` with de-duplicated, NULL-free ``ads``, ``sites``, ``segments``."""
    return requests.select(
        "request_id", clean_list("ads").alias("ads"), clean_list("sites").alias("sites"),
        clean_list("segments").alias("segments"),
    )


def _seeds(req: DataFrame) -> DataFrame:
    cols = [F.col("request_id"), F.lit(None).cast("binary").alias("cookies_sketch")]
    cols += [F.lit(None).cast("bigint").alias(m) for m in MEASURES]
    return req.select(*cols)


def key_rollup(activity: DataFrame, lg_k: int = DEFAULT_LG_K, listed: DataFrame | None = None) -> DataFrame:
    """The activity rollup merged per ad and per site: ``kind, key, cookies_sketch`` and measures.

    With ``listed`` (``kind, key``) only those ads and sites are merged, and the others'
    sketches are never moved.
    """
    keyed = activity.select(
        "cookies_sketch", *MEASURES,
        F.explode(F.array(
            F.struct(F.lit("ad").alias("kind"), F.col("ad_id").alias("key")),
            F.struct(F.lit("site").alias("kind"), F.col("site_id").alias("key")),
        )).alias("k"),
    ).select("k.kind", "k.key", "cookies_sketch", *MEASURES).filter("key is not null")
    if listed is not None:
        keyed = keyed.join(checked_broadcast(listed, LISTED_KEYS), ["kind", "key"], "left_semi")
    return keyed.groupBy("kind", "key").agg(
        merge_sketches("cookies_sketch", lg_k).alias("cookies_sketch"), *[F.sum(m).alias(m) for m in MEASURES])


def listed_keys(req: DataFrame, activity: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Sketch and measures of every ad and every site that a request lists, one row each."""
    wanted = (
        req.select("request_id", F.lit("ad").alias("kind"), F.explode("ads").alias("key"))
        .unionByName(req.select("request_id", F.lit("site").alias("kind"), F.explode("sites").alias("key")))
    )
    merged = key_rollup(activity, lg_k, wanted.select("kind", "key").distinct())
    return wanted.join(merged, ["kind", "key"]).select("request_id", "cookies_sketch", *MEASURES)


def audience_matches(req: DataFrame, activity: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Rows whose union of sketches and sums of measures are each request's audience.

    A popular site has a rollup row, and so a sketch, for every ad it showed, and
    many requests list it.  The rollup is therefore merged per ad and per site first:
    a request meets one sketch for each ad or site that it lists.  A union does not
    mind cookies that come twice; measures of an ad on a site that are both listed
    would count twice, so a row without a sketch takes them off once.
    """
    both = req.select("request_id", "sites", F.explode("ads").alias("ad_id")).select(
        "request_id", "ad_id", F.explode("sites").alias("site_id"))
    twice = both.join(activity.select("ad_id", "site_id", *MEASURES), ["ad_id", "site_id"]).select(
        "request_id", F.lit(None).cast("binary").alias("cookies_sketch"), *[(-F.col(m)).alias(m) for m in MEASURES])
    return listed_keys(req, activity, lg_k).unionByName(twice)


def segment_matches(req: DataFrame, segment_rollup: DataFrame) -> DataFrame:
    """Segment rollup rows of each request's segments, each (request, segment) once."""
    rollup = segment_rollup.select("segment", "cookies_sketch", *MEASURES)
    pairs = req.select("request_id", F.explode("segments").alias("segment"))
    return pairs.join(rollup, "segment").select("request_id", "cookies_sketch", *MEASURES)


def _estimates(rows: DataFrame, lg_k: int) -> DataFrame:
    merged = rows.groupBy("request_id").agg(
        merge_sketches("cookies_sketch", lg_k).alias("cookies_sketch"),
        *[F.sum(m).alias(m) for m in MEASURES],
    )
    return merged.select(
        "request_id",
        sketch_size("cookies_sketch").alias("reach"),
        *[F.coalesce(F.col(m), F.lit(0).cast("bigint")).alias(m) for m in MEASURES],
    )


def audience_estimate_batch(requests: DataFrame, activity: DataFrame,
                            lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Reach, impressions and clicks of every request's ads-or-sites audience."""
    req = clean_requests(requests)
    return _estimates(audience_matches(req, activity, lg_k).unionByName(_seeds(req)), lg_k)


def segments_estimate_batch(requests: DataFrame, segment_rollup: DataFrame,
                            lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Every request's segments union, measures counted once per matching segment."""
    req = clean_requests(requests)
    return _estimates(segment_matches(req, segment_rollup).unionByName(_seeds(req)), lg_k)


def segments_estimate_raw_batch(requests: DataFrame, log: DataFrame, segment_sketches: DataFrame | None = None,
                                lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Every request's segments union from the log, each matching log row once.

    Log rows are dealt into blocks that meet every request, so no row is made for a
    request and a log row that it matches.  Pass ``segment_sketches`` if they are
    stored; otherwise they are built from the log.
    """
    req = clean_requests(requests)
    if segment_sketches is None:
        segment_sketches = rollup_of_segments(log, lg_k)
    kind = req.schema["request_id"].dataType.simpleString()
    sums = cookie_blocks.over_row_blocks(
        log.select("ad_id", "site_id", "cookie_id", "segments", *MEASURES), req.select("request_id", "segments"),
        cookie_blocks.measure_sums, f"request_id {kind}, impressions long, clicks long",
    ).groupBy("request_id").agg(*[F.sum(m).alias(m) for m in MEASURES])
    return segment_unions(req, segment_sketches, lg_k).join(sums, "request_id").select(
        "request_id", sketch_size("s").alias("reach"), *MEASURES)


def segment_unions(req: DataFrame, segment_rollup: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """``request_id, s``: the union of each request's segments, empty if it lists none.

    The requests are placed by id first and the segment sketches sent to them, so a
    sketch is not moved once for every request that lists it.  Pass a stored segment
    table, so that counting it is cheap.
    """
    segments = checked_broadcast(segment_rollup.select("segment", "cookies_sketch"), broadcast_rows(lg_k))
    listed = req.select("request_id", "segments").repartition("request_id").select(
        "request_id", F.explode_outer("segments").alias("segment"))
    return listed.join(segments, "segment", "left").groupBy("request_id").agg(merge_sketches("cookies_sketch", lg_k).alias("s"))


def _audience_and_segment_sketches(requests: DataFrame, activity: DataFrame, segment_rollup: DataFrame,
                                   lg_k: int) -> DataFrame:
    """``request_id, a, s``: each request's audience sketch and segments-union sketch."""
    audiences = audience_sketches(requests, activity, lg_k).withColumnRenamed("cookies_sketch", "a")
    return audiences.join(segment_unions(clean_requests(requests), segment_rollup, lg_k), "request_id")


def audience_intersection_batch(requests: DataFrame, activity: DataFrame,
                                segment_rollup: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Per request, estimated cookies of its audience inside the union of its segments."""
    merged = _audience_and_segment_sketches(requests, activity, segment_rollup, lg_k)
    return merged.select("request_id", sketch_overlap("a", "s").alias("overlap"))


def audience_exclusion_batch(requests: DataFrame, activity: DataFrame,
                             segment_rollup: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Per request: audience ``reach`` and ``remaining``, its cookies outside all its segments."""
    merged = _audience_and_segment_sketches(requests, activity, segment_rollup, lg_k)
    return merged.select("request_id", sketch_size("a").alias("reach"),
                         sketch_difference_size("a", "s").alias("remaining"))


def request_answers(requests: DataFrame, activity: DataFrame, segment_rollup: DataFrame,
                    lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Everything a planner asks about a request, from the two rollups alone.

    ``request_id, audience_reach, segments_reach, overlap, impressions, clicks``:
    cookies of its ads or sites, cookies of its segments, cookies in both, and the
    audience's measures.
    """
    req = clean_requests(requests)
    audiences = audience_matches(req, activity, lg_k).unionByName(_seeds(req)).groupBy("request_id").agg(
        merge_sketches("cookies_sketch", lg_k).alias("a"),
        *[F.coalesce(F.sum(m), F.lit(0)).cast("bigint").alias(m) for m in MEASURES],
    )
    merged = audiences.join(segment_unions(req, segment_rollup, lg_k), "request_id")
    return merged.select("request_id", sketch_size("a").alias("audience_reach"), sketch_size("s").alias("segments_reach"),
                         sketch_overlap("a", "s").alias("overlap"), *MEASURES)


def audience_sketches(requests: DataFrame, activity: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """``request_id, cookies_sketch``: every request's audience sketch (empty if none)."""
    req = clean_requests(requests)
    rows = listed_keys(req, activity, lg_k).unionByName(_seeds(req))
    return rows.groupBy("request_id").agg(merge_sketches("cookies_sketch", lg_k).alias("cookies_sketch"))


def profile(audiences: DataFrame, key: str, segment_sketches: DataFrame,
            lg_k: int = DEFAULT_LG_K, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Overlap of every audience with every segment: ``key, segment, overlap``.

    The output is the product of the two tables by definition.  The segment
    side is the bounded taxonomy: it is broadcast when its row count times
    the largest sketch size stays within ``max_bytes`` (about 8,000 segments
    for 256 MB at lg k 11), and joined as a shuffled product otherwise.
    Pass a stored segment table, so that counting it is cheap.
    """
    segs = checked_broadcast(segment_sketches.select("segment", F.col("cookies_sketch").alias("s")),
                             broadcast_rows(lg_k, max_bytes))
    # The product's cost grows with its output, not with the bytes of the
    # audience side, so that side is spread over every core by its key
    # rather than left in the few partitions its size would suggest.
    cores = audiences.sparkSession.sparkContext.defaultParallelism
    spread_audiences = audiences.select(key, F.col("cookies_sketch").alias("a")).repartition(cores, key)
    pairs = spread_audiences.crossJoin(segs)
    return pairs.select(key, "segment", sketch_overlap("a", "s").alias("overlap"))


def audience_profile_batch(requests: DataFrame, activity: DataFrame, segment_rollup: DataFrame,
                           lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Every request's audience against every segment: ``request_id, segment, overlap``."""
    return profile(audience_sketches(requests, activity, lg_k), "request_id", segment_rollup, lg_k)
