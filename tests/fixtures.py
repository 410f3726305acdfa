"""Small impression logs built in the tests, with their hand-derived answers."""

from __future__ import annotations

from reachlens.sources.schemas import IMPRESSION_LOG

TECH = ["income:50000", "education:high-school", "interest:technology"]


def log_df(spark, rows):
    return spark.createDataFrame(rows, IMPRESSION_LOG)


def column_cardinality(spark):
    """Three rows, three cookies, two sites."""
    return log_df(spark, [
        ("bmw", "forbes.com", "cookie#1", 10, 1, TECH),
        ("bmw", "forbes.com", "cookie#2", 5, 2, ["income:150000", "education:college", "interest:auto"]),
        ("bmw", "auto.com", "cookie#3", 7, 0, ["income:100000", "education:phd", "interest:music"]),
    ])


def rollup_rows(spark):
    return log_df(spark, [
        ("bmw", "forbes.com", "cookie#1", 10, 1, TECH),
        ("bmw", "forbes.com", "cookie#2", 5, 2, ["income:50000", "education:college", "interest:auto"]),
        ("bmw", "auto.com", "cookie#3", 7, 0, ["income:100000", "education:high-school", "interest:auto"]),
    ])


COHORTS = [
    ("bmw", "forbes.com", 10, 1, TECH),
    ("bmw", "forbes.com", 5, 2, ["income:50000", "education:college", "interest:auto"]),
    ("bmw", "auto.com", 7, 0, ["income:100000", "education:high-school", "interest:auto"]),
    ("audi", "cnn.com", 2, 0, ["income:50000", "interest:audi", "education:high-school"]),
]


def four_cohorts(spark):
    """Four cohorts of 100 rows, each row with its own cookie."""
    rows = [
        (ad, site, f"c{i}-{n}", imp, clk, segs)
        for i, (ad, site, imp, clk, segs) in enumerate(COHORTS, start=1)
        for n in range(100)
    ]
    return log_df(spark, rows)


def edge_cases(spark):
    """NULL and empty ids, repeated cookies and segments, NULL measures and elements.

    Impressions are powers of two so a wrong total is easy to trace.
    """
    return log_df(spark, [
        ("a", "x", "c1", 1, 0, ["s", "t"]),
        ("a", "x", "c1", 2, 1, ["s"]),
        ("a", "y", "c2", 4, 0, ["s", "s"]),
        ("b", "x", None, 8, 1, ["t"]),
        ("b", "y", "", 16, 0, []),
        (None, "y", "c3", 32, 1, None),
        ("b", "z", "c1", None, None, [None]),
    ])
