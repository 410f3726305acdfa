"""The corpus operators against brute force on small made-up rows, odd ones included."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import regex
import tiktoken
from pyspark.sql import functions as F

from reachlens.llm import (
    byte_bpe,
    decontamination,
    license_scan,
    quality_classifier,
    quality_rules,
    repeated_text,
    secret_scan,
    simhash_dedup,
    token_counts,
    url_filter,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, __id string"
ODD_TEXTS = [None, "", " \n\t", "x", "one two", "é" * 300, "word " * 3000]


def documents(spark, texts):
    """Documents with a column that clashes with internal names; the last row is repeated, one has no id."""
    rows = [(i, t, "en", "s", len(t or ""), "own") for i, t in enumerate(texts)]
    rows += rows[-1:] + [(None, "no id", None, None, 5, None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def prose():
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(2, 8))) for _ in range(400)]
    return [" ".join(rng.choices(words, k=rng.randint(60, 200))) for _ in range(60)]


@pytest.mark.parametrize("run", [
    lambda d: repeated_text.remove_repeated(d), lambda d: license_scan.scan_licenses(d),
    lambda d: quality_rules.judge_quality(d), lambda d: simhash_dedup.near_duplicates(d),
    lambda d: byte_bpe.decode(byte_bpe.encode(d)),
])
def test_odd_rows_and_empty_tables_give_a_row_each(spark, run):
    docs = documents(spark, ODD_TEXTS)
    assert run(docs).count() == len(ODD_TEXTS) + 2
    assert run(docs.limit(0)).count() == 0


def test_filters_keep_all_columns(spark, prose):
    docs = documents(spark, ODD_TEXTS + prose[:3])
    items = spark.createDataFrame([(1, None), (2, ""), (3, prose[0][:200])], "item_id long, text string")
    for kept in (
        quality_rules.keep_good(docs), simhash_dedup.keep_one(docs),
        decontamination.without_items(docs, items), secret_scan.redact(docs),
    ):
        assert kept.columns == docs.columns
        assert kept.count() > 0
    assert decontamination.without_items(docs, items.limit(0)).count() == docs.count()
    assert secret_scan.redact(docs.limit(0)).count() == 0


def test_repeated_strings_match_brute_force(spark, prose):
    length = 40
    shared = prose[0][:95]
    texts = prose + [f"x{shared}y{prose[1][k:k + 45]}z" for k in range(15)]
    texts += ["a" * 300, "ab" * 100, "a" * (length - 1), None, prose[2], prose[3][:41], prose[3][1:41]]
    counts = Counter(
        t[i : i + length] for t in ((t or "").encode() for t in texts) for i in range(len(t) - length + 1)
    )
    expected = {}
    for doc_id, text in enumerate((t or "").encode() for t in texts):
        covered = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if counts[text[i : i + length]] > 1:
                covered[i : i + length] = True
        expected[doc_id] = bytes(np.frombuffer(text, np.uint8)[~covered])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: bytes(r["kept"]) for r in repeated_text.remove_repeated(docs, length).collect()}
    assert got == expected


def test_unique_text_around_a_common_passage_stays(spark):
    rng = random.Random(3)
    passage = "shared by thousands of documents"
    own = lambda: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=30))
    texts = [own() + passage + own() for _ in range(4200)]
    # these two share one string more
    texts += [f"{own()}k12345678{passage}l{own()}", f"{own()}m12345678{passage}n{own()}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    changed = repeated_text.remove_repeated(docs, 40).filter("n_removed > 0").collect()
    assert {r["doc_id"]: (r["n_removed"], r["spans"][0]["start"]) for r in changed} == {4200: (40, 31), 4201: (40, 31)}


def test_simhash_groups_match_brute_force(spark, prose):
    texts = [*ODD_TEXTS, *prose, *(p + " tail" for p in prose[:30]), *(p.upper() for p in prose[:5])]
    rows = simhash_dedup.near_duplicates(documents(spark, texts)).filter("doc_id is not null").distinct().collect()
    prints = {r["doc_id"]: int(r["fingerprint"], 16) for r in rows}
    for doc_id, text in enumerate(texts):
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [simhash_dedup.shingle_hashes(s.split(), 4, 42)[0].item() for s in shingles]
        bits = (sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64)))
        assert prints[doc_id] == bits
    component = dict(zip(prints, prints))
    for _ in prints:
        for a in prints:
            near = [b for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4]
            smallest = min(component[b] for b in near)
            for b in near:
                component[b] = smallest
        if all(component[component[a]] == component[a] for a in component):
            break
    assert {r["doc_id"]: r["component_id"] for r in rows} == component


def test_one_document_stays_per_group_of_near_duplicates(spark, prose):
    one, other, third, fourth = prose[:4]
    rows = [(2, one), (1, one), (1, one), (1, other), (None, third), (None, fourth), (3, third), (None, None)]
    kept = simhash_dedup.keep_one(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, kept)) == Counter([(1, one), (1, other), (3, third), (None, fourth), (None, None)])


def test_large_buckets_are_compared_in_parts(spark):
    rng = np.random.default_rng(1)
    near = [int(5 ^ (1 << int(a)) ^ (1 << int(b))) for a, b in rng.integers(0, 60, (400, 2))]
    prints = spark.createDataFrame([(p,) for p in set(near)], "fp long")
    edges = simhash_dedup.links(prints, 4, bucket_limit=20)
    roots = simhash_dedup.connected_components(edges)
    assert roots.select("root").distinct().count() == 1
    assert roots.count() == len(set(near))


def test_tokens_match_the_library_and_decode_back(spark, prose):
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE)
    library = tiktoken.Encoding(
        "own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.load_ranks(path), special_tokens={}
    )
    texts = [*ODD_TEXTS, *prose, "aaaa" * 99 + "abab" * 50, "it's 漢字 🎉\n\n  x", "<|endoftext|>"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    encoded = byte_bpe.encode(docs, path, held_words=1000)
    for row in byte_bpe.decode(encoded, path).collect():
        text = texts[row["doc_id"]] or ""
        assert row["ids"] == library.encode_ordinary(text)
        assert bytes(row["decoded"]) == text.encode()
    sha = lambda data: hashlib.sha256(data).hexdigest()
    for row in byte_bpe.digests(encoded, path).collect():
        text = texts[row["doc_id"]] or ""
        ids = library.encode_ordinary(text)
        packed = b"".join(i.to_bytes(4, "little") for i in ids)
        assert tuple(row)[1:] == (len(ids), sha(packed), sha(text.encode()))


def test_tokens_stay_right_when_the_vocabulary_starts_anew(prose, monkeypatch):
    monkeypatch.setattr(byte_bpe, "VOCABULARY_WORDS", 50)
    monkeypatch.setattr(byte_bpe, "OUTPUT_WORDS", 100)
    ranks = byte_bpe.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE))
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    vocabulary = byte_bpe.Vocabulary(regex.compile(byte_bpe.SPLIT_PATTERN), byte_bpe.Merges(ranks))
    texts = ["", "a b", *prose, "", "a b a b", ""]
    got = {}
    for ids, tokens, starts in byte_bpe.encode_texts(enumerate(texts), vocabulary, held_words=10_000):
        got |= {i: tokens[a:b].tolist() for i, a, b in zip(ids, starts, starts[1:])}
    assert got == {i: library.encode_ordinary(text) for i, text in enumerate(texts)}


def test_contained_items(spark, prose):
    item, edited = prose[0], prose[1].split()
    edited[20] = "changed"
    docs = documents(spark, [prose[5] + " " + item.upper() + "! " + prose[6], " ".join(edited), *prose[7:20], None])
    items = spark.createDataFrame([(1, item), (2, prose[1]), (3, "two words"), (4, None)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.contained_items(docs, items, block_chars=500).collect()}
    assert found == {(0, 1), (1, 2)}


def test_short_benchmark_items_remove_nothing(spark):
    long_item = "Which river flows through the old town of Paris?"
    docs = spark.createDataFrame([(0, "Paris in May"), (1, f"Quiz: {long_item} The Seine."), (2, None)], "doc_id long, text string")
    items = spark.createDataFrame([(0, "Paris"), (1, long_item), (2, None), (3, "")], "item_id long, text string")
    assert {r["doc_id"] for r in decontamination.without_items(docs, items).collect()} == {0, 2}


def test_quality_counts_match_brute_force(spark, prose):
    texts = [*ODD_TEXTS, *prose[:10], "a b c\na b c\n\n \n# a b c $", "x y x y x y"]
    counts = quality_rules.with_counts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    for row in counts.collect():
        text = texts[row["doc_id"]] or ""
        words = regex.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        seen = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if regex.search(r"[^\x20\x09-\x0D]", line)]
        assert (row["n_words"], row["word_chars"]) == (len(words), sum(map(len, words)))
        assert row["n_symbols"] == len(regex.findall(r"[#*$%&|<>]", text))
        assert row["n_dup_lines"] == len(lines) - len(set(lines))
        assert row["n_repeat_words"] == len(repeated)


def test_license_labels_and_places(spark):
    # licence notices made up for the test
    texts = {
        0: "Under the MIT License. And mit  license!", 1: "GNU Lesser General Public License v3",
        2: "SPDX-License-Identifier: Apache-2.0", 3: "mit, license", 4: "submit license", 5: None,
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = {r["doc_id"]: r for r in license_scan.scan_licenses(docs).collect()}
    assert (rows[0]["n_base"], rows[0]["first_word"], rows[0]["last_word"], rows[0]["labels"]) == (2, 2, 5, "mit")
    assert (rows[1]["base_labels"], rows[1]["labels"]) == ("gpl", "gpl,lgpl")
    assert [d["label"] for d in rows[1]["detections"]] == ["lgpl"]
    assert (rows[2]["base_labels"], rows[2]["labels"], rows[2]["score"]) == ("", "apache", 1.0)
    assert (rows[3]["labels"], rows[4]["labels"], rows[5]["labels"]) == ("mit", "", "")
    assert (rows[4]["n_words"], rows[4]["first_word"], rows[5]["n_words"]) == (2, None, 0)


def test_secrets_are_masked_and_numbers_are_not(spark):
    # keys and numbers made up for the test
    key = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    texts = [f'the token = "{key(i)}" stands here' for i in range(60)]
    texts += [f"order 4{i:015d} was sent" for i in range(60)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_chars long")
    rows = {r["doc_id"]: r for r in secret_scan.redact(docs).collect()}
    assert all(rows[i]["text"] == 'the token = "[secret]" stands here' for i in range(60))
    assert all(rows[i]["text"] == texts[i] for i in range(60, 120))
    assert rows[0]["n_chars"] == len(rows[0]["text"])
    found = secret_scan.scan_secrets(docs).filter("doc_id = 0").first()
    assert texts[0][found["start"] : found["start"] + found["length"]] == found["value"] == key(0)


def test_key_blocks_and_short_passwords_are_masked(spark):
    # keys, passwords and numbers made up for the test
    line = lambda i: (hashlib.sha256(str(i).encode()).hexdigest() * 2)[:64]
    block = lambda i: "-----BEGIN RSA PRIVATE KEY-----\n" + "\n".join(line(i + k) for k in range(5)) + "\n-----END RSA PRIVATE KEY-----"
    texts = [f"a key:\n{block(i)}\nand text" for i in range(40)]
    texts += [f"password = 'p{i}!x, y' and p" for i in range(40)]
    texts += [f"order 4{i:015d} was sent, author: Kim" for i in range(80)]
    docs = spark.createDataFrame([(i % 40, t) for i, t in enumerate(texts)], "doc_id long, text string")
    kept = Counter(r["text"] for r in secret_scan.redact(docs).collect())
    assert kept == Counter(["a key:\n[secret]\nand text"] * 40 + ["password = '[secret]' and p"] * 40 + texts[80:])


def test_classifier_on_held_out_documents(spark, small_dir):
    scored = quality_classifier.document_scores(spark, small_dir)
    labels = spark.read.parquet(f"{small_dir}/labels.parquet")
    held = scored.join(labels, "doc_id").filter("held_out and quality is not null")
    assert held.filter("predicted = quality").count() > 0.95 * held.count()


def test_token_totals_count_a_batch_once(spark, tmp_path):
    schema = "source string, lang string, tokenizer string, change string, tokens long, old_tokens long"
    table = str(tmp_path / "totals")
    assert token_counts.totals(spark, table).count() == 0
    first = [("a", "en", "t1", "insert", 10, None)] * 2 + [(None, None, "t1", "insert", None, None)]
    second = [("a", "en", "t1", "revise", 12, 10), ("a", "en", "t1", "delete", 10, None), (None, None, "t1", "delete", 0, None)]
    for rows, name in ((first, "1"), (second, "2"), (first, "1")):
        token_counts.apply_batch(spark.createDataFrame(rows, schema), table, name)
    assert [tuple(r) for r in token_counts.totals(spark, table).collect()] == [("a", "en", "t1", 1, 12)]


def test_url_verdicts(spark):
    urls = {
        "https://A.example.org/es/1?x": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "http://b.com/fr/casino": ("b.com", "/fr/casino", "com/fr/", "allow"),
        "http://casino-x.net/a": ("casino-x.net", "/a", None, "block"),
        "http://casinos.net/free": ("casinos.net", "/free", None, "allow"),
        "http://free-bets.net": ("free-bets.net", "", None, "block"),
        "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)], "page_id long, url string, host string")
    rows = sorted(url_filter.judge_urls(pages).collect())
    assert [(r["host"], r["path"], r["rule"], r["verdict"]) for r in rows] == list(urls.values())
    assert pages.select(F.count("url")).first()[0] == len(urls) - 1
