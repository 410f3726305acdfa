"""Licence notices as they stand in real files; all texts are made up for the test."""

import re

import pytest

from reachlens.llm import license_scan


def example_of(pattern):
    """A text that a rule's pattern matches: first alternatives, all optional parts, words on lines of their own."""
    pattern = pattern.removeprefix("(?<![a-z0-9])").removesuffix("(?![a-z0-9])")
    for part, text in {license_scan.GAP + "++": "\n", license_scan.GAP + "*+": "", r"\x20": " ", r"\S*": "", r"\(": "<", r"\)": ">"}.items():
        pattern = pattern.replace(part, text)
    while "(?:" in pattern:
        pattern = re.sub(r"\(\?:([^()|]*)(?:\|[^()]*)?\)\??", r"\1", pattern)
    pattern = re.sub(r"\[(.)[^]]*\]\+?", r"\1", pattern)
    return pattern.replace("?", "").replace("\\", "").replace("<", "(").replace(">", ")")


def labels_of(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [row["labels"] for row in license_scan.scan_licenses(docs).orderBy("doc_id").collect()]


def test_every_rule_finds_its_own_example(spark):
    rules = license_scan.signature_rules()
    examples = [example_of(rule["pattern"]) for rule in rules]
    for rule, example in zip(rules, examples):
        assert rule["gate"] in example and rule["keyword"] in example, rule
    found = labels_of(spark, examples)
    missed = [(rule["label"], example, labels) for rule, example, labels in zip(rules, examples, found) if rule["label"] not in labels.split(",")]
    assert not missed


def test_notices_in_comments_and_licence_texts(spark):
    texts = {
        "Subject to the Mozilla Public\nLicense": "mpl",
        " * Licensed under the Apache\n * License, Version 2.0": "apache",
        "// GNU Lesser General\n// Public License": "gpl,lgpl",
        "see https://scripts.sil.org/OFL": "ofl",
        "Expat License": "mit",
        "Permission is hereby granted, free of charge, to any person\nobtaining a copy of this software": "mit",
        "Redistribution and use in source and binary forms, with or without": "bsd",
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and '
        'associated documentation files (the "Software"), to deal with the Software without restriction': "ncsa",
        "Creative Commons Attribution-ShareAlike 4.0": "cc-by-sa",
        "CC-BY-NC-SA": "cc-by-nc-sa",
        "They hereby waived the general warranty; redistribution follows": "",
    }
    assert labels_of(spark, texts) == list(texts.values())


@pytest.mark.parametrize("filler", [" ", "\n", "*", "# "])
def test_long_gaps(spark, filler):
    assert labels_of(spark, ["mozilla public" + filler * 300_000, "mozilla public" + filler * 300_000 + " license"]) == ["", "mpl"]
