"""URL filtering with host rules and a weighted vocabulary.

A URL is first looked up in a list of allow and block rules (host and path
prefix, longest rule wins).  A URL that no rule covers is judged by its words:
an Aho-Corasick automaton finds all terms of a vocabulary in one pass, a hit
counts only when no letter or digit touches it, and the URL is blocked on one
strict term or on several distinct soft terms.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlens.llm.common import read

#: Terms that reject a URL on their own.
STRICT_TERMS = (
    "adult", "casino", "escort", "hentai", "malware", "phishing", "porn", "spam",
    "sportsbook", "viagra", "warez", "xxx",
)
#: Terms that reject a URL only together with others.
SOFT_TERMS = (
    "ads", "bet", "bets", "bonus", "cheap", "click", "deal", "deals", "discount",
    "download", "farm", "free", "loan", "loans", "lottery", "pills", "poker", "prize",
    "promo", "sex", "sexy", "slots", "track", "tracker", "win", "winner",
)
SOFT_LIMIT = 2

#: (verdict, host, path prefix) of the site list applied by ``judge_pages``.
SITE_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

SCHEMA = "host string, path string, rule string, verdict string, strict_hits int, soft_hits int"


def ascii_lower(text: str) -> str:
    return text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


def host_and_path(url: str | None) -> tuple[str, str]:
    """Lower-cased host and path of a URL; both empty without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    end = min((i for i in map(rest.find, "/?#") if i >= 0), default=len(rest))
    path = rest[end:].partition("#")[0].partition("?")[0]
    return ascii_lower(rest[:end]), path


def rules_by_host(rules: Sequence[tuple[str, str, str]]) -> Mapping[str, list[tuple[str, str, str]]]:
    """Rules grouped by host as (path, rule text, verdict)."""
    grouped: dict[str, list[tuple[str, str, str]]] = {}
    for verdict, host, path in rules:
        grouped.setdefault(host, []).append((path, host + path, verdict))
    return grouped


def longest_rule(host: str, path: str, grouped) -> tuple[str, str] | None:
    """The longest rule fitting the URL as (rule, verdict); between equals, block wins."""
    labels = host.split(".") if host else []
    fitting = [
        (len(text), verdict == "block", text, verdict)
        for k in range(len(labels))
        for prefix, text, verdict in grouped.get(".".join(labels[k:]), ())
        if path.startswith(prefix)
    ]
    return max(fitting)[2:] if fitting else None


def term_automaton(strict: Sequence[str], soft: Sequence[str]):
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for strictness, terms in ((False, soft), (True, strict)):
        for term in terms:
            automaton.add_word(term, (term, strictness))
    automaton.make_automaton()
    return automaton


def term_hits(url: str, automaton) -> tuple[int, int]:
    """Numbers of distinct strict and soft terms standing alone in a lower-cased URL."""
    found = set()
    for end, (term, strict) in automaton.iter(url):
        start = end - len(term) + 1
        if not (url[start - 1 : start].isalnum() or url[end + 1 : end + 2].isalnum()):
            found.add((term, strict))
    strict_hits = sum(strict for _, strict in found)
    return strict_hits, len(found) - strict_hits


def judge_urls(
    pages: DataFrame,
    rules: Sequence[tuple[str, str, str]] = SITE_RULES,
    strict: Sequence[str] = STRICT_TERMS,
    soft: Sequence[str] = SOFT_TERMS,
    soft_limit: int = SOFT_LIMIT,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """One row per page: its id, host, path, deciding rule, verdict and term hits.

    Other columns of ``pages`` are not read.  A NULL URL, or one without
    ``://``, has an empty host and path and no rule; its text is still searched
    for terms, so a NULL URL is allowed.  Repeated pages give repeated rows.
    """
    grouped = rules_by_host(rules)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = term_automaton(strict, soft) if strict or soft else None
        for batch in batches:
            columns: list[list] = [[] for _ in range(6)]
            for url in batch.column(1).to_pylist():
                host, path = host_and_path(url)
                rule, verdict = longest_rule(host, path, grouped) or (None, None)
                hits = term_hits(ascii_lower(url), automaton) if url and automaton else (0, 0)
                if verdict is None:
                    verdict = "block" if hits[0] or hits[1] >= soft_limit else "allow"
                for column, value in zip(columns, (host, path, rule, verdict, *hits)):
                    column.append(value)
            kinds = [pa.string()] * 4 + [pa.int32()] * 2
            arrays = [pa.array(c, kind) for c, kind in zip(columns, kinds)]
            names = [batch.schema.names[0], "host", "path", "rule", "verdict", "strict_hits", "soft_hits"]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], names)

    source = pages.select(F.col(id_col).alias("__id"), F.col(url_col).alias("__url"))
    kind = source.schema["__id"].dataType.simpleString()
    judged = source.mapInArrow(judge, f"__id {kind}, {SCHEMA}")
    return judged.withColumnRenamed("__id", id_col)


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the URL of every crawled page."""
    return judge_urls(read(spark, data_dir, "pages")).select(
        "page_id", "host", "path", "rule", "verdict", "strict_hits", "soft_hits"
    )
