"""Rearranged texts against a plain version, and their exact way back."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from loadgate.llm import infilling

TOKENS = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
# made up: marks in texts and halves of marks where a text or a cut ends
TEXTS = [None, "", " ", "\n\n", "one", " one two  ", "日本 語 é\tx y z ", "has <P> in it",
         "ends with <M", "> begins so", "a <S b <P c > d", "<", "x" * 3, "long  words " * 9000]


def _rearranged(key, text):
    tokens = TOKENS.findall(text)
    digest = hashlib.sha256(f"42:{key}".encode()).hexdigest()
    draws = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(x % (len(tokens) + 1) for x in draws[:2])
    prefix, middle, suffix = ("".join(x) for x in (tokens[:a], tokens[a:b], tokens[b:]))
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 50:
        return "plain", text, len(tokens), None, None
    sizes = len(tokens), len(prefix), len(middle)
    if draws[3] % 100 < 80:
        return "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", *sizes
    return "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", *sizes


def test_texts_are_rearranged_and_restored(spark):
    rows = [(i, TEXTS[i % len(TEXTS)], "own") for i in range(20 * len(TEXTS))] + [(3, "\n\n", "own")] * 2
    table = spark.createDataFrame(rows, "doc_id long, text string, output string")
    made = table.select("doc_id", "text", "output", infilling.fill_in_middle(
        F.col("text"), F.col("doc_id")).alias("made"))
    made = made.withColumn("back", infilling.restore(F.col("made.output"), F.col("made.form")))
    got = made.collect()
    assert len(got) == len(rows) and {r.made.form for r in got} == {"plain", "psm", "spm"}
    for r in got:
        m = r.made
        assert (m.form, m.output.decode(), m.tokens, m.prefix_chars, m.middle_chars) \
            == _rearranged(r.doc_id, r.text or "")
        assert r.back.decode() == (r.text or "") and r.output == "own"


def test_no_rows_and_null_keys(spark):
    table = spark.createDataFrame([(None, "a b c")] * 2, "doc_id long, text string")
    made = infilling.fill_in_middle(F.col("text"), F.col("doc_id"), moved_percent=100).alias("made")
    assert len({r.made.output for r in table.select(made).collect()}) == 1
    assert table.limit(0).select(made).count() == 0
