"""Licence detection with ordered signature rules.

Hundreds of signatures (titles, grant sentences, SPDX tags, addresses and the
characteristic sentences of known licences) are tried in order of priority.
Their words may stand on several lines, with comment marks between them.  A
cheap keyword test, taken from the rules, decides first whether a text can hold
any, then which rules are worth running.  Where detections overlap, one that lies inside a detection of equal or higher
priority is suppressed: "GNU Lesser General Public License" is not also a GPL
notice.  Everything runs as Spark expressions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reachlens.llm.common import read, stored

#: Base phrases and their labels: always reported where the words stand together.
BASE = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

#: label | word that every name of the licence holds | name pattern | SPDX id pattern | address pattern
#: Names and SPDX ids are regular expressions over lower-cased text; a space in them is any gap between words.
LICENSES = r"""
mit | mit | (?:the )?mit(?:/x11)? (?:license|licence) | mit | opensource\.org/licenses?/mit
apache | apache | (?:the )?apache(?: software)? (?:license|licence)(?:,? (?:version )?[12](?:\.[01])?)? | apache-[12]\.[01] | apache\.org/licenses/license-[12]\.[01]
agpl | affero | (?:gnu )?affero general public (?:license|licence)(?:,? v(?:ersion )?3)? | agpl-3\.0(?:-only|-or-later)? | gnu\.org/licenses/agpl
lgpl | lesser | (?:gnu )?lesser general public (?:license|licence)(?:,? v(?:ersion )?[23](?:\.[01])?)? | lgpl-[23]\.[01](?:-only|-or-later)? | gnu\.org/licenses/(?:old-licenses/)?lgpl
gpl | general | (?:gnu )?general public (?:license|licence)(?:,? v(?:ersion )?[123])? | gpl-[123]\.0(?:-only|-or-later)? | gnu\.org/licenses/(?:old-licenses/)?gpl
gfdl | documentation | (?:gnu )?free documentation (?:license|licence) | gfdl-1\.[123] | gnu\.org/licenses/fdl
bsd | bsd | (?:new |modified |simplified |original )?(?:[0234]-clause )?bsd(?: [0234]-clause)? (?:license|licence) | bsd-[1234]-clause | opensource\.org/licenses?/bsd-[23]-clause
mpl | mozilla | mozilla public (?:license|licence)(?:,? v(?:ersion )?[12]\.[01])? | mpl-[12]\.[01] | mozilla\.org/(?:en-us/)?mpl
epl | eclipse | eclipse public (?:license|licence)(?:,? v(?:ersion )?[12]\.0)? | epl-[12]\.0 | eclipse\.org/legal/epl
edl | eclipse | eclipse distribution (?:license|licence) | edl-1\.0 | eclipse\.org/org/documents/edl
cddl | development | common development and distribution (?:license|licence) | cddl-1\.[01] | opensource\.org/licenses?/cddl
cpl | common | common public (?:license|licence) | cpl-1\.0 | opensource\.org/licenses?/cpl
eupl | european | european union public (?:license|licence) | eupl-1\.[012] | joinup\.ec\.europa\.eu/\S*eupl
isc | isc | (?:the )?isc (?:license|licence) | isc | opensource\.org/licenses?/isc
zlib | zlib | (?:the )?zlib(?:/libpng)? (?:license|licence) | zlib | opensource\.org/licenses?/zlib
boost | boost | boost software (?:license|licence)(?:,? version 1\.0)? | bsl-1\.0 | boost\.org/license_1_0
artistic | artistic | (?:the )?artistic (?:license|licence)(?: 2\.0)? | artistic-[12]\.0 | opensource\.org/licenses?/artistic
python | python | python software foundation (?:license|licence) | psf-2\.0 | python\.org/psf/license
php | php | (?:the )?php (?:license|licence)(?:,? version 3\.0?1?)? | php-3\.0?1? | php\.net/license
ruby | ruby | (?:the )?ruby (?:license|licence) | ruby | ruby-lang\.org/\S*license
unlicense | unlicense | (?:the )?unlicense | unlicense | unlicense\.org
wtfpl | what | do what the [a-z*]+ you want to public (?:license|licence) | wtfpl | wtfpl\.net
ofl | font | (?:sil )?open font (?:license|licence)(?:,? version 1\.[01])? | ofl-1\.[01] | scripts\.sil\.org/ofl
ecl | educational | educational community (?:license|licence) | ecl-[12]\.0 | opensource\.org/licenses?/ecl
ms-pl | microsoft | microsoft public (?:license|licence) | ms-pl | opensource\.org/licenses?/ms-pl
ms-rl | reciprocal | microsoft reciprocal (?:license|licence) | ms-rl | opensource\.org/licenses?/ms-rl
osl | software | open software (?:license|licence) | osl-[123]\.0 | opensource\.org/licenses?/osl
afl | academic | academic free (?:license|licence) | afl-[123]\.[012] | opensource\.org/licenses?/afl
ncsa | ncsa | (?:university of illinois/)?ncsa open source (?:license|licence) | ncsa | opensource\.org/licenses?/ncsa
postgresql | postgresql | (?:the )?postgresql (?:license|licence) | postgresql | postgresql\.org/about/licen[cs]e
openssl | openssl | (?:the )?openssl (?:license|licence) | openssl | openssl\.org/source/license
odbl | database | open database (?:license|licence) | odbl-1\.0 | opendatacommons\.org/licenses/odbl
odc-by | commons | open data commons attribution (?:license|licence) | odc-by-1\.0 | opendatacommons\.org/licenses/by
cc-by-nc-nd | commons | creative commons (?:attribution-noncommercial-noderiv(?:ative)?s|by-nc-nd)(?: [1234]\.0)? | cc-by-nc-nd-[1234]\.0 | creativecommons\.org/licenses/by-nc-nd
cc-by-nc-sa | commons | creative commons (?:attribution-noncommercial-sharealike|by-nc-sa)(?: [1234]\.0)? | cc-by-nc-sa-[1234]\.0 | creativecommons\.org/licenses/by-nc-sa
cc-by-nc | commons | creative commons (?:attribution-noncommercial|by-nc)(?: [1234]\.0)? | cc-by-nc-[1234]\.0 | creativecommons\.org/licenses/by-nc
cc-by-nd | commons | creative commons (?:attribution-noderiv(?:ative)?s|by-nd)(?: [1234]\.0)? | cc-by-nd-[1234]\.0 | creativecommons\.org/licenses/by-nd
cc-by-sa | commons | creative commons (?:attribution-sharealike|by-sa)(?: [1234]\.0)? | cc-by-sa-[1234]\.0 | creativecommons\.org/licenses/by-sa
cc-by | commons | creative commons (?:attribution|by)(?: [1234]\.0)? | cc-by-[1234]\.0 | creativecommons\.org/licenses/by/
cc0 | cc0 | cc0(?: 1\.0)?(?: universal)? | cc0-1\.0 | creativecommons\.org/publicdomain/zero
"""

#: label | part of a word in every match | pattern: sentences that only this licence has, and short forms of its name.
#: A sentence that two licences share goes to the one whose longer wording contains it.
NOTICES = r"""
mit | hereby | permission is hereby granted,? free of charge,? to any person obtaining a copy
mit | licen | (?:the )?expat (?:license|licence)
mit | licen | mit-licen[cs]ed
ncsa | hereby | permission is hereby granted,? free of charge,? to any person obtaining a copy of this software and associated documentation files \(the "?software"?\),? to deal with the software
boost | hereby | permission is hereby granted,? free of charge,? to any person or organization obtaining a copy
bsd | hereby | permission to use,? copy,? modify,? and(?:/or)? distribute this software for any purpose with or without fee is hereby granted
isc | hereby | permission to use,? copy,? modify,? and(?:/or)? distribute this software for any purpose with or without fee is hereby granted,? provided that the above copyright notice
postgresql | hereby | permission to use,? copy,? modify,? and distribute this software and its documentation for any purpose,? without fee,? and without a written agreement is hereby granted
bsd | redistribution | redistribution and use in source and binary forms
bsd | licen | bsd-licen[cs]ed
apache | licen | unless required by applicable law or agreed to in writing,? software distributed under the license is distributed on an
apache | licen | apache-licen[cs]ed
gpl | licen | the licenses for most software(?: and other practical works)? are designed to take away your freedom to share and change
gpl | gplv | (?:gnu )?gplv[123]\+?
lgpl | redistribut | this library is free software[:;,]? you can redistribute it
lgpl | lgplv | (?:gnu )?lgplv[23](?:\.1)?\+?
agpl | prominently | your modified version must prominently offer all users interacting with it remotely
agpl | agplv | (?:gnu )?agplv3\+?
mpl | licen | this source code form is subject to the terms of the mozilla public license
mpl | distributed | if a copy of the mpl was not distributed with this file
zlib | misrepresented | the origin of this software must not be misrepresented
zlib | plainly | altered source versions must be plainly marked as such
artistic | semblance | the copyright holder maintains some semblance of artistic control over the development of the package
unlicense | unencumbered | this is free and unencumbered software released into the public domain
wtfpl | wtfpl | wtfpl
cc0 | waived | has waived all copyright and related or neighboring rights
cc0 | cc0 | cc0
ofl | individual | neither the font software nor any of its individual components
openssl | openssl | this product includes software developed by the openssl project
php | php | this product includes php software
python | psf | psf is making python available to licensee
cc-by-nc-nd | by-nc-nd | cc(?:-|\x20)by-nc-nd
cc-by-nc-sa | by-nc-sa | cc(?:-|\x20)by-nc-sa
cc-by-nc | by-nc | cc(?:-|\x20)by-nc
cc-by-nd | by-nd | cc(?:-|\x20)by-nd
cc-by-sa | by-sa | cc(?:-|\x20)by-sa
cc-by | cc by | cc\x20by
cc-by | cc-by | cc-by
"""
#: Priority and confidence of the notices.
NOTICE = (2, 0.95)

#: Ways a text invokes a licence, as (priority, confidence, pattern around the name).  A lower
#: priority number goes first.
PHRASINGS = (
    (1, 1.0, r"spdx-license-identifier: *{spdx}"),
    (2, 0.95, r"(?:licensed|released|distributed|published|available|redistributed) under (?:the )?(?:terms of (?:the )?)?{name}"),
    (3, 0.9, r"(?:subject to|covered by|governed by|compliance with) (?:the )?(?:terms of (?:the )?)?{name}"),
    (4, 0.85, r"(?:https?://)?(?:www\.)?{address}"),
    (5, 0.8, r"licen[cs]e: *{name}"),
    (6, 0.8, r"licen[cs]e: *{spdx}"),
    (7, 0.6, r"{name}"),
)

#: What stands between two words: white space, and comment marks at the start of a line.
GAP = r"[ \t\r\n*#/;>]"


def _rule(label: str, gate: str, keyword: str, priority: int, confidence: float, pattern: str) -> dict:
    spaced = re.sub(r" (\*?)", lambda space: GAP + ("*+" if space[1] else "++"), pattern)
    return {
        "label": label, "gate": gate, "keyword": keyword, "priority": priority, "confidence": confidence,
        "pattern": rf"(?<![a-z0-9]){spaced}(?![a-z0-9])",
    }


def _gate(pattern: str) -> str:
    """A rare part of a word that stands in every match of a name or address."""
    for part in ("licen", "commons", "cc0"):
        if part in pattern:
            return part
    return re.match(r"[a-z.\\-]+", pattern)[0].replace("\\", "")


def signature_rules() -> list[dict]:
    """All signatures, ordered by priority.

    A match of a rule holds its ``gate``, which is rare in other texts, and its ``keyword``.
    """
    rules = []
    for line in LICENSES.strip().splitlines():
        label, keyword, name, spdx, address = (part.strip() for part in line.split(" | "))
        domain, tag = re.match(r"[a-z-]+", address)[0], re.match(r"[a-z0-9]+", spdx)[0]
        needs = {1: ("licen", "spdx-license"), 4: (_gate(address), domain), 6: ("licen", tag)}
        for priority, confidence, phrasing in PHRASINGS:
            pattern = phrasing.format(name=f"(?:{name})", spdx=f"(?:{spdx})", address=address)
            rules.append(_rule(label, *needs.get(priority, (_gate(name), keyword)), priority, confidence, pattern))
    for line in NOTICES.strip().splitlines():
        label, part, pattern = line.split(" | ")
        rules.append(_rule(label, part, part, *NOTICE, pattern))
    return sorted(rules, key=lambda rule: rule["priority"])


NOT_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _rule_array(rules: list[dict]) -> Column:
    """The rules as one literal array of structs, built as SQL text in a single call."""
    quoted = lambda text: "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
    structs = (
        f"named_struct('number', {number}, 'label', {quoted(r['label'])}, 'keyword', {quoted(r['keyword'])}, "
        f"'priority', {r['priority']}, 'confidence', {r['confidence']}D, 'pattern', {quoted(r['pattern'])})"
        for number, r in enumerate(rules)
    )
    return F.expr(f"array({', '.join(structs)})")


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _base_places(plain: Column, n_words: Column, phrase: str, label: str) -> Column:
    """Places of one phrase in a text of single-spaced words: label, number, first and last start."""
    pieces = F.split(plain, f"(?i) {phrase}(?= )", -1)
    after = _spaces(F.element_at(pieces, -1)) - 1
    return F.struct(
        F.lit(label).alias("label"),
        (F.size(pieces) - 1).cast("long").alias("n"),
        _spaces(F.element_at(pieces, 1)).cast("long").alias("first"),
        (n_words - after - len(phrase.split())).cast("long").alias("last"),
    )


def scan_licenses(docs: DataFrame, rules: list[dict] | None = None, id_col: str = "doc_id") -> DataFrame:
    """One row per row of ``docs`` with its licence labels.

    n_words, base_labels and n_base, first_word, last_word tell where the base
    phrases stand (word positions from 0); ``detections`` lists what the
    signature rules found after suppression, with character spans; ``labels``
    joins both and ``score`` is the confidence of the surest detection (0.5 for
    a base phrase alone, 0 for none).  NULL and empty texts have no words and no
    labels; repeated rows are scanned each; other columns are not read.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rules = rules or signature_rules()
    has_keyword = F.lit(False)
    for part in sorted({"licen", *(rule["gate"] for rule in rules)}):  # base phrases hold the first
        has_keyword = has_keyword | F.col("lower").contains(part)
    source = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_col).alias("id"),
        text.alias("text"),
        F.split(text, NOT_WORD, -1).alias("words"),
        F.lower(text).alias("lower"),
    )
    # a separator at either end leaves an empty piece there
    ends = (F.element_at("words", 1) == "").cast("int") + (F.element_at("words", -1) == "").cast("int")
    source = source.withColumns(
        {"n_words": F.greatest(F.size("words") - ends, F.lit(0)).cast("long"), "candidate": has_keyword}
    ).drop("words")
    plain = F.concat(F.lit(" "), F.trim(F.regexp_replace("text", NOT_WORD, " ")), F.lit(" "))
    with_texts = source.withColumn("plain", F.when(F.col("candidate"), plain)).drop("text")
    base = F.array(*[_base_places(F.col("plain"), F.col("n_words"), *item) for item in BASE.items()])
    # what a rule matches, and what stands between its matches: their lengths give the spans
    spans = lambda rule: F.struct(
        rule["number"].alias("rule"), rule["label"].alias("label"), rule["priority"].alias("priority"), rule["confidence"].alias("confidence"),
        F.arrays_zip(
            F.transform(F.split("lower", rule["pattern"], -1), F.length).alias("gap"),
            F.transform(F.regexp_extract_all("lower", rule["pattern"], F.lit(0)), F.length).alias("length"),
        ).alias("parts"),
    )
    usable = F.filter(_rule_array(rules), lambda r: F.contains(F.col("lower"), r["keyword"]))
    scanned = stored(
        with_texts.select(
            "row", "id", "n_words",
            F.when(F.col("candidate"), F.filter(base, lambda b: b["n"] > 0)).alias("base"),
            F.when(F.col("candidate"), F.filter(F.transform(usable, spans), lambda m: F.size(m["parts"]) > 1)).alias("hits"),
        ),
        "license-hits",
    )
    kept = unsuppressed(scanned.select("row", F.explode("hits").alias("hit")))
    found = kept.groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("start", "end", "label", "confidence"))).alias("detections")
    )
    labelled = scanned.join(found.withColumnRenamed("row", "__row"), F.col("row") == F.col("__row"), "left")
    names = lambda column: F.coalesce(F.transform(column, lambda x: x["label"]), F.array().cast("array<string>"))
    listed = lambda array: F.array_join(F.array_sort(F.array_distinct(array)), ",")
    by_base = F.when(F.size("base") > 0, 0.5).otherwise(0.0)
    return labelled.select(
        F.col("id").alias(id_col),
        "n_words",
        F.coalesce(F.aggregate("base", F.lit(0).cast("long"), lambda n, b: n + b["n"]), F.lit(0)).alias("n_base"),
        F.array_min(F.transform("base", lambda b: b["first"])).alias("first_word"),
        F.array_max(F.transform("base", lambda b: b["last"])).alias("last_word"),
        listed(names("base")).alias("base_labels"),
        listed(F.concat(names("base"), names("detections"))).alias("labels"),
        F.greatest(by_base, F.array_max(F.transform("detections", lambda d: d["confidence"]))).alias("score"),
        "detections",
    )


def unsuppressed(hits: DataFrame) -> DataFrame:
    """Detections (row, label, confidence, start, end) that no other one outranks and contains.

    Within a text, detections are walked by start, the longest first; one is
    suppressed when an equally or more important one before it reaches as far.
    """
    parts = hits.select("row", "hit.rule", "hit.label", "hit.priority", "hit.confidence", F.posexplode("hit.parts").alias("k", "part"))
    same_rule = Window.partitionBy("row", "rule").orderBy("k")
    end = F.sum(F.col("part.gap") + F.coalesce("part.length", F.lit(0))).over(same_rule)
    placed = parts.withColumn("end", end).filter("part.length is not null")
    placed = placed.withColumn("start", F.col("end") - F.col("part.length")).drop("part", "k")
    before = Window.partitionBy("row").orderBy("start", F.desc("end"), "priority", "rule").rowsBetween(
        Window.unboundedPreceding, -1
    )
    reached = F.lit(False)
    for priority, *_ in PHRASINGS:
        furthest = F.max(F.when(F.col("priority") == priority, F.col("end"))).over(before)
        outranks = (F.col("priority") >= priority) & (furthest >= F.col("end"))
        reached = reached | F.coalesce(outranks, F.lit(False))
    return placed.withColumn("reached", reached).filter(~F.col("reached")).drop("reached")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence labels of every document."""
    return scan_licenses(read(spark, data_dir, "documents")).drop("detections")
