"""Importance resampling against a plain version, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from loadgate.llm import resampling

WORDS = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _grams(text):
    words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words + [" ".join(x) for x in zip(words, words[1:])], len(words)


def _brute(rows, target):
    buckets = [[zlib.crc32(g.encode()) % 10000 for g in _grams(t)[0]] for _, t in rows]
    s = Counter(b for own in buckets for b in own)
    t = Counter(zlib.crc32(g.encode()) % 10000 for x in target for g in _grams(x)[0])
    all_s, all_t = sum(s.values()) + 10000, sum(t.values()) + 10000
    scored = []
    for (key, text), own in zip(rows, buckets):
        gains = [math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t))) for b in own]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        scored.append((key, len(own), weight, score, _grams(text)[1] >= 20))
    able = sorted((x for x in scored if x[4]), key=lambda x: (-x[3], x[0] is not None, x[0]))
    rank = {id(x): n + 1 for n, x in enumerate(able[:25 * len(able) // 100])}
    return sorted([(*x[:4], rank.get(id(x))) for x in scored], key=str)


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(3)
    vocabulary = [f"{'Wort' * (i % 3)}é{i}" for i in range(300)]
    text = lambda n: ", ".join(pick.choices(vocabulary, k=n))
    return ([(i, text(i % 60)) for i in range(400)] + [(500, None), (501, ""), (502, "..."), (None, text(30)),
            (503, text(40000)), (504, "one word " * 30), (505, "one word " * 30)])


def test_draw_equals_the_plain_version(spark, rows, monkeypatch):
    monkeypatch.setattr(resampling, "WORDS_AT_ONCE", 1000)  # long texts go over several blocks
    target = ["Worté1, Worté4 é3", None, "é3 é6 " * 50]
    table = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, id int, score int")
    got = resampling.resample(table, spark.createDataFrame([(t,) for t in target], "text string"))
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, got.collect()), key=str) == _brute(rows, target)


def test_empty_tables_and_repeated_rows(spark, rows):
    table = spark.createDataFrame(rows[:40] * 3, "doc_id long, text string")
    none = table.select("text").limit(0)
    assert resampling.resample(table.limit(0), none).count() == 0
    got = resampling.resample(table, none, percent=50, min_words=1).collect()
    assert len(got) == 120 and sorted(r["rank"] for r in got if r["rank"]) == list(range(1, 59))


def test_equal_keys_of_different_ngrams_get_slots_of_their_own(monkeypatch):
    monkeypatch.setattr("xxhash.xxh64_intdigest", lambda gram: len(gram) % 2)
    grams = [b"a", b"b", b"cc", b"a", b"dd", b"b", b"a"]
    slots, buckets, counts = resampling.intern(grams)
    assert len(set(slots.tolist())) == 4 and [counts[i] for i in slots] == [3, 2, 1, 3, 1, 2, 3]
    assert [buckets[i] for i in slots] == [zlib.crc32(g) % 10000 for g in grams]
