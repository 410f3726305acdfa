"""Exact audiences of many requests, counted over blocks of cookies.

A popular ad or site is listed by many requests and reached many cookies, so a row for
every request and cookie of its audience would be far larger than the log.  Cookies
are dealt into blocks instead, and every block meets all requests: there a set of
cookies is one array, and a request's audience is counted without being written.
Blocks share no cookie, so their counts add up.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Log rows that make up one block, on average.
BLOCK_ROWS = 200_000
NONE = np.zeros(0, np.int64)


def over_blocks(log: DataFrame, req: DataFrame, count: Callable[[pa.Table, pa.Table], pa.Table], schema: str,
                block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``count(log rows, requests)`` of every block of cookies; every request is in each block."""
    return _over(log, log.filter("cookie_id is not null").select("ad_id", "site_id", "cookie_id", "segments"), ["cookie_id"],
                 req, count, schema, block_rows)


def over_row_blocks(log: DataFrame, req: DataFrame, count: Callable[[pa.Table, pa.Table], pa.Table], schema: str,
                    block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The same over blocks of log rows, whose cookies may be in several blocks."""
    return _over(log, log, ["ad_id", "site_id", "cookie_id"], req, count, schema, block_rows)


def _over(log, rows, by, req, count, schema, block_rows) -> DataFrame:
    blocks = log.count() // block_rows + 1
    rows = rows.withColumn("block", F.pmod(F.xxhash64(*by), F.lit(blocks)))
    asked = req.withColumn("block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint"))))
    return rows.repartition(blocks, "block").groupBy("block").cogroup(
        asked.repartition(blocks, "block").groupBy("block")).applyInArrow(count, schema)


def column(table: pa.Table, name: str) -> pa.Array:
    return pa.concat_arrays(table[name].chunks) if table[name].num_chunks else pa.array([], table[name].type)


def coded(values: pa.Array) -> tuple[np.ndarray, list]:
    """A number for every value, -1 for NULL, and the values by number."""
    encoded = values.dictionary_encode()
    return encoded.indices.fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64), encoded.dictionary.to_pylist()


def plain_lists(lists: pa.Array) -> list[list]:
    """The lists of a list column, without an Arrow array for each of them."""
    values, ends = lists.flatten().to_pylist(), np.cumsum(lists.value_lengths().fill_null(0)).tolist()
    return [values[start:end] for start, end in zip([0, *ends], ends)]


class Block:
    """The cookies of a block by ad, by site and by segment."""

    def __init__(self, log: pa.Table):
        cookies, names = coded(column(log, "cookie_id"))
        self.size = len(names)
        self.ads = self._members(cookies, *coded(column(log, "ad_id")))
        self.sites = self._members(cookies, *coded(column(log, "site_id")))
        lists = column(log, "segments")
        lengths = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        self.listed = np.repeat(cookies, lengths), *coded(lists.flatten())

    def _members(self, cookies: np.ndarray, codes: np.ndarray, values: list) -> dict[str, np.ndarray]:
        """Cookies of every value, each once."""
        pairs = np.unique((codes * self.size + cookies)[codes >= 0])
        codes, cookies = np.divmod(pairs, max(self.size, 1))
        return dict(zip(values, np.split(cookies, np.searchsorted(codes, np.arange(1, len(values))))))

    def segments(self) -> dict[str, np.ndarray]:
        return self._members(*self.listed)

    def cookie_segments(self) -> tuple[np.ndarray, np.ndarray, list]:
        """Where each cookie's segments start, the segments' numbers, and their names."""
        cookies, codes, names = self.listed
        pairs = np.unique((cookies * len(names) + codes)[codes >= 0])
        cookies, codes = np.divmod(pairs, max(len(names), 1))
        return np.searchsorted(cookies, np.arange(self.size + 1)), codes, names

    def audience(self, ads: list[str], sites: list[str]) -> list[np.ndarray]:
        """The cookies of each listed ad and site that the block has."""
        found = [self.ads.get(ad) for ad in ads] + [self.sites.get(site) for site in sites]
        return [members for members in found if members is not None]

    def union(self, parts: list[np.ndarray]) -> np.ndarray:
        held = np.zeros(self.size, bool)
        for part in parts:
            held[part] = True
        return held


def audience_counts(log: pa.Table, req: pa.Table) -> pa.Table:
    """Cookies of each request's audience, of its segments, and of both."""
    block = Block(log)
    segments = block.segments()
    counts = np.zeros((req.num_rows, 3), np.int64)
    asked = zip(*(req[name].to_pylist() for name in ("ads", "sites", "segments")))
    for i, (ads, sites, wanted) in enumerate(asked):
        audience = block.audience(ads, sites)
        carrying = block.union([segments[s] for s in wanted if s in segments])
        counts[i, 1] = np.count_nonzero(carrying)
        if audience:
            held = block.union(audience)
            counts[i, 0], counts[i, 2] = np.count_nonzero(held), np.count_nonzero(held & carrying)
    return pa.table([req["request_id"], *map(pa.array, counts.T.copy())], ["request_id", "audience", "segment_reach", "overlap"])


def measure_sums(log: pa.Table, req: pa.Table) -> pa.Table:
    """Impressions and clicks of the log rows that list one of each request's segments, each row once."""
    lists = column(log, "segments")
    rows = np.repeat(np.arange(log.num_rows), lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    codes, names = coded(lists.flatten())
    codes, rows = np.divmod(np.unique((codes * log.num_rows + rows)[codes >= 0]), max(log.num_rows, 1))
    listing = dict(zip(names, np.split(rows, np.searchsorted(codes, np.arange(1, len(names))))))
    measures = np.stack([column(log, m).fill_null(0).to_numpy(zero_copy_only=False) for m in ("impressions", "clicks")], axis=1)
    totals = {name: measures[rows].sum(axis=0) for name, rows in listing.items()}
    sums = np.zeros((req.num_rows, 2), np.int64)
    for i, wanted in enumerate(req["segments"].to_pylist()):
        wanted = sorted((s for s in wanted if s in listing), key=lambda s: -len(listing[s]))
        if wanted:
            sums[i] = totals[wanted[0]]
        if len(wanted) > 1:
            counted = np.zeros(log.num_rows, bool)
            counted[listing[wanted[0]]] = True
            for segment in wanted[1:]:
                new = listing[segment][~counted[listing[segment]]]
                sums[i] += measures[new].sum(axis=0)
                counted[new] = True
    return pa.table([req["request_id"], *map(pa.array, sums.T.copy())], ["request_id", "impressions", "clicks"])


def segment_counts(log: pa.Table, req: pa.Table) -> pa.Table:
    """Cookies of every segment within the audiences, in parts that add up.

    A part is one row with its segments and their ``overlaps`` as lists, as most
    requests have a few cookies of many segments in every block.
    Rows without a ``request_id`` count the cookies of one ad or site, once for all
    requests whose ``kind`` and ``key`` name it; the others count the cookies that the
    request's remaining ads and sites add.  Where several of these requests share some
    of the remaining ones too, the cookies that those add are counted once for all of them.
    """
    block = Block(log)
    members = {(kind, key): cookies for kind, of_keys in (("ad", block.ads), ("site", block.sites)) for key, cookies in of_keys.items()}
    held = np.zeros(block.size, bool)

    def added(keys: Iterable[tuple[str, str]]) -> np.ndarray:
        """Cookies of some ads and sites that are not held yet; from now on they are."""
        new = [NONE]
        for key in keys:
            new.append(members[key][~held[members[key]]])
            held[new[-1]] = True
        return np.concatenate(new)

    asking = defaultdict(list)
    requests = zip(*(req[name].to_pylist() for name in ("request_id", "kind", "key")),
                   *(plain_lists(column(req, name)) for name in ("ads", "sites")))
    for request, *first, ads, sites in requests:
        keys = [("ad", ad) for ad in ads] + [("site", site) for site in sites]
        asking[tuple(first)].append((request, [key for key in keys if key in members and key != tuple(first)]))

    def parts() -> Iterator[tuple[list[tuple], np.ndarray]]:
        """Cookies to be counted, and the ``request_id, kind, key`` of all rows that they are counted for."""
        for first, requests in asking.items():
            of_first = added([first] if first in members else [])
            yield [(None, *first)], of_first
            listed = Counter(key for _, keys in requests for key in keys)
            sharing = defaultdict(list)
            for request, keys in requests:
                sharing[frozenset(key for key in keys if listed[key] > 1)].append(((request, "request", str(request)), keys))
            for shared, owners in sharing.items():
                of_shared = added(shared if len(owners) > 1 else [])
                yield [owner for owner, _ in owners], of_shared
                for owner, keys in owners:
                    of_owner = added(keys)
                    yield [owner], of_owner
                    held[of_owner] = False
                held[of_shared] = False
            held[of_first] = False

    starts, codes, names = block.cookie_segments()
    schema = pa.schema([("request_id", req.schema.field("request_id").type), ("kind", pa.string()), ("key", pa.string()),
                        ("segments", pa.list_(pa.string())), ("overlaps", pa.list_(pa.int32()))])
    tables, waiting, size = [], [], 0
    for owners, cookies in parts():
        if len(cookies):
            waiting.append((owners, cookies))
            size += len(cookies) + int((starts[cookies + 1] - starts[cookies]).sum())
            if size >= block.size + len(codes):  # about as much at once as the block has itself
                tables.append(segment_lists(waiting, starts, codes, names, schema))
                waiting, size = [], 0
    return pa.concat_tables([*tables, segment_lists(waiting, starts, codes, names, schema)])


def segment_lists(parts: list[tuple[list[tuple], np.ndarray]], starts: np.ndarray, codes: np.ndarray, names: list,
                  schema: pa.Schema) -> pa.Table:
    """A row for every owner of each part that has segments: how many of the part's cookies carry each."""
    cookies = np.concatenate([NONE, *(cookies for _, cookies in parts)])
    first, lengths = starts[cookies], starts[cookies + 1] - starts[cookies]
    ends = np.cumsum(lengths)
    segments = codes[np.repeat(first - (ends - lengths), lengths) + np.arange(lengths.sum())]
    part = np.repeat(np.repeat(np.arange(len(parts)), [len(cookies) for _, cookies in parts]), lengths)
    found, times = np.unique(part * len(names) + segments, return_counts=True)
    part, segments = np.divmod(found, max(len(names), 1))
    ends = pa.array(np.searchsorted(part, np.arange(len(parts) + 1)), pa.int32())
    lists = [pa.ListArray.from_arrays(ends, values) for values in (
        pa.array(names, pa.string()).take(pa.array(segments)), pa.array(times, pa.int32()))]
    owned = [(i, owner) for i in np.unique(part) for owner in parts[i][0]]
    rows = pa.array([i for i, _ in owned], pa.int64())
    return pa.table([*(pa.array([owner[c] for _, owner in owned], schema.types[c]) for c in range(3)),
                     *(values.take(rows) for values in lists)], schema=schema)
