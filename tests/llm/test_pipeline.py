"""Every stage of the corpus pipeline on odd rows, made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

# names that the stages use for columns of their own
CLASHING = ["row", "id", "key", "size", "copies", "copy", "hash", "_row", "_block", "_value", "_source",
            "component_id", "fingerprint", "dealt", "target", "finish", "shard", "ids", "telling"]
TEXT = "the quick brown fox jumps over the lazy dog while seven grey geese look on and say nothing"


@pytest.fixture()
def labelled(spark, tmp_out):
    spark.createDataFrame([(i, 1, int(i % 2 == 0)) for i in range(40)],
                          "doc_id long, quality int, toxic int").write.parquet(f"{tmp_out}/labels.parquet")
    return tmp_out


def _documents(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    return docs.select("*", *[F.lit(f"own {name}").alias(name) for name in CLASHING])


def test_stages_keep_extra_columns_and_take_odd_rows(spark, labelled):
    rows = [(i, f"word{i} {'vile' if i % 2 == 0 else 'kind'} text{i * 7} number{i * 11}", "en",
             "a" if i % 3 else None, None) for i in range(40)]
    rows += [(50, TEXT, "en", "b", 5), (51, TEXT, None, "b", 5), (51, TEXT, None, "b", 5),
             (52, None, None, None, None), (None, "", None, "a", None), (53, "long words " * 20000, "en", "a", 1),
             (54, "Write to ann.lee@mail.test today please my friend", "en", "b", 2)]
    docs = _documents(spark, rows)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, labelled)
        assert after.columns == docs.columns, name
        kept = after.collect()
        assert all(r[c] == f"own {c}" for r in kept for c in CLASHING), name
        ids = [r.doc_id for r in kept]
        if name == "toxicity":
            assert not {i for i in ids if i is not None and i < 40 and i % 2 == 0}
            assert {50, 51, 52, 53, 54, None} <= set(ids)
        if name == "near_duplicates":
            assert ids.count(50) == 1 and 51 not in ids and {53, 54} <= set(ids)
            assert len({None, 52} & set(ids)) == 1  # both are without words
        if name == "personal_data":
            assert "ann.lee@mail.test" not in {r.doc_id: r.text for r in kept}[54]
        docs = spark.createDataFrame(kept, docs.schema)
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, labelled).collect()
    assert {r.doc_id for r in pieces} == {r.doc_id for r in docs.collect()}


def test_stages_take_an_empty_table(spark, labelled):
    docs = _documents(spark, [])
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, labelled).count() == 0
