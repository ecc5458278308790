import re

import pytest
from pyspark.sql import functions as F

from pitchmart.llm import licenses


def base_scan(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    found = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lowered)
    places, labels = [], set()
    for phrase, label in licenses.BASE_PHRASES.items():
        parts = phrase.split()
        hits = [i for i in range(len(found)) if found[i : i + len(parts)] == parts]
        places += hits
        labels |= {label} if hits else set()
    return len(found), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(labels))


TEXTS = [
    "Released under the MIT License.",
    "MIT",
    "License mit license license",
    None,
    "",
    "...",
    "mit\n\n-- LICENSE, Apache license; GNU General Public License v3",
    "permit license; mit licenses; émit license",
    "x " * 60000 + "Mit License",
    "SPDX-License-Identifier: (MIT OR GPL-2.0-only) AND CC-BY-4.0\nmit license",
    "spdx license identifier",
    "mit",
    "license",
    "All rights reserved",
]


def test_base_columns_match_plain_version(documents):
    docs = documents(list(enumerate(TEXTS)), partitions=1).withColumn("score", F.lit("x"))
    got = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    for i, text in enumerate(TEXTS):
        r = got[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == base_scan(text)
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))
        assert 0 <= r.score <= 1 and (r.score > 0) == bool(r.labels)
    assert got[9].labels == "cc-by,gpl,mit" and got[9].freedom == 0.8
    assert got[13].labels == "reserved" and got[13].freedom == 0.0


@pytest.mark.parametrize(
    ("expression", "freedom", "kinds"),
    [
        ("MIT", 0.9, {"mit"}),
        ("MIT OR GPL-3.0-only AND Apache-2.0", 0.9, {"mit", "gpl", "apache"}),
        ("(MIT OR GPL-3.0-only) AND GPL-2.0", 0.2, {"mit", "gpl"}),
        ("GPL-2.0-only WITH Classpath-exception-2.0", 0.6, {"gpl"}),
        ("LGPL-2.1-or-later AND BSD-3-Clause */", 0.5, {"lgpl", "bsd"}),
        ("MIT then some words", 0.9, {"mit"}),
        ("MIT and see the notice file", 0.9, {"mit"}),
        ("MIT AND GPL-2.0 or, at 3 places, others.", 0.2, {"mit", "gpl"}),
        ("Apache-2.0.", 0.9, {"apache"}),
        ("House-License-7", 0.0, {"house-license-7"}),
    ],
)
def test_expressions(expression, freedom, kinds):
    found = licenses.evaluate(licenses.postfix(expression))
    assert found[0] == pytest.approx(freedom) and found[1] == kinds


@pytest.mark.parametrize("expression", ["", "OR MIT", "(MIT", "MIT AND", "()", ")", "see the notice file", "(MIT or see", "..."])
def test_malformed_expressions_give_nothing(expression):
    assert licenses.postfix(expression) == []


def test_empty_table(documents):
    assert licenses.scan_licenses(documents([])).count() == 0
