"""Documents without an id, or with a shared one, are filtered each by its own text."""

from __future__ import annotations

from reachlens.llm import decontamination, quality_rules


def test_only_the_failing_document_goes(spark):
    good = [" ".join(f"{name}{i}" for i in range(80)) for name in ("one", "two")]
    rows = [(None, good[0]), (None, "short"), (None, good[1]), (1, good[0]), (1, "short"), (1, good[1])]
    docs = spark.createDataFrame([(*row, "en", None) for row in rows], "doc_id long, text string, lang string, source string")
    texts = lambda kept: sorted(r["text"] for r in kept.collect())
    assert texts(quality_rules.keep_good(docs)) == sorted(good * 2)
    items = spark.createDataFrame([(1, good[1])], "item_id long, text string")
    assert texts(decontamination.without_items(docs, items)) == sorted([good[0], "short"] * 2)
