"""License detections on texts made up for the tests."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from loadgate.llm import licenses
from loadgate.llm.license_rules import rules
from loadgate.llm.words import ascii_lower_words

PHRASES = {"under the mit license": "own-mit", "go go": "own-go"}


def _found(text, phrases=None):
    return [tuple(d) for d in licenses.detect(ascii_lower_words(text.encode()), phrases or {})]


@pytest.mark.parametrize("text, labels", [
    ("Licensed under the Apache License, Version 2.0 (the \"License\");", ["apache-2"]),
    ("This work is licensed under the GNU Lesser General Public Licence, version 3.", ["lgpl-3"]),
    ("SPDX-License-Identifier: GPL-2.0-only", ["gpl-2"]),
    ("See https://creativecommons.org/licenses/by-nc-sa/4.0/.", ["cc-by-nc-sa"]),
    ("CC BY-NC-ND 4.0 and CC-BY", ["cc-by-nc-nd", "cc-by"]),
    ("Redistribution and use in source and binary forms, with or without modification, are permitted",
     ["bsd"]),
    ("Tous droits réservés.", ["all-rights-reserved"]),
    ("Kommt mit der Lizenz, by the apache of public domains; a license to drive.", []),
])
def test_signatures(text, labels):
    assert [label for label, _, _, _ in _found(text)] == labels


def test_contained_detections_go_but_phrases_stay():
    text = "Released under the MIT License. Go go go! SPDX-License-Identifier: MIT"
    assert _found(text, PHRASES) == [
        ("mit", "notice", 0, 5), ("own-mit", "phrase", 1, 5), ("own-go", "phrase", 5, 7),
        ("own-go", "phrase", 6, 8), ("mit", "tag", 8, 12)]


def test_rules_are_found_by_their_keyword():
    for kind, label, keyword, pattern in rules():
        assert label == label.lower() and re.compile(pattern)
        # the keyword's first letters open some branch of the pattern
        assert keyword.split(" ")[0][:3] in pattern.replace("licen[cs]e", "license"), (label, keyword)


def test_scan_of_odd_rows(spark):
    texts = [None, "", "...", "É éA 中文 x1", "under the MIT license " * 20000, "go go", "go go"]
    table = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)],
                                  "doc_id long, text string, found string")
    scan = licenses.scan_licenses(F.col("text"), PHRASES).alias("scan")
    got = table.select("doc_id", "found", scan, licenses.certainty(scan["found"]).alias("sure")) \
        .orderBy("doc_id").collect()
    assert [r.scan.n_words for r in got] == [0, 0, 0, 4, 80000, 2, 2]
    assert [len(r.scan.found) for r in got] == [0, 0, 0, 0, 20000, 1, 1]
    assert [r.sure for r in got] == [0.0] * 4 + [0.9] * 3 and {r.found for r in got} == {"own"}
    assert got[4].scan.found[-1].first == 79996
    assert table.limit(0).select(scan).count() == 0
