"""Storage listings, keys and artifacts worked out by hand; all rows are made up."""

from __future__ import annotations

import datetime as dt

from loadgate.operators import catalog, runs as run_ops
from tests.builders import run_rows

DAY = dt.datetime(2026, 3, 1, 9)


def _objects(spark, rows):
    """(key, hours after DAY, size)."""
    return spark.createDataFrame([(k, DAY + dt.timedelta(hours=h), s) for k, h, s in rows],
                                 "key string, last_modified timestamp, size bigint")


def _tuples(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_catalog_lists_nested_keys_and_empty_objects(spark):
    objects = _objects(spark, [("perf/web/a.csv", 1, 10), ("perf/web/old/a.csv", 2, 10), ("perf/", 3, 0),
                               ("perfect.csv", 4, 1), ("x/perf/b.csv", 5, 1), ("Perf/c.csv", 6, 1)])
    at = lambda h: DAY + dt.timedelta(hours=h)
    assert _tuples(catalog.file_catalog(objects)) == [
        ("perf/", at(3), 0), ("perf/web/a.csv", at(1), 10), ("perf/web/old/a.csv", at(2), 10)]
    assert catalog.file_catalog(objects, "").count() == 6


def test_latest_n_objects_with_equal_times_and_nested_keys(spark):
    objects = _objects(spark, [
        ("perf/web/b.csv", 5, 1), ("perf/web/a.csv", 5, 1), ("perf/web/old/c.csv", 7, 1), ("perf/web/z.csv", 1, 1),
        ("perf/api/one.csv", 2, 0), ("perf/loose.csv", 9, 1), ("other/web/d.csv", 9, 1), ("top.csv", 9, 1)])
    ranked = lambda n: [(r.folder, r["rank"], r.key) for r in catalog.latest_n_objects(objects, n)
                        .orderBy("folder", "rank").collect()]
    # equal times go to the smaller key
    assert ranked(3) == [("perf/api/", 1, "perf/api/one.csv"), ("perf/web/", 1, "perf/web/old/c.csv"),
                         ("perf/web/", 2, "perf/web/a.csv"), ("perf/web/", 3, "perf/web/b.csv")]
    assert ranked(1) == [("perf/api/", 1, "perf/api/one.csv"), ("perf/web/", 1, "perf/web/old/c.csv")]


def test_latest_two_runs_with_a_folder_of_one_object(spark):
    objects = _objects(spark, [("perf/web/b.csv", 5, 1), ("perf/web/a.csv", 5, 1), ("perf/web/c.csv", 4, 1),
                               ("perf/api/one.csv", 2, 0)])
    at = lambda h: DAY + dt.timedelta(hours=h)
    assert _tuples(catalog.latest_two_runs(objects)) == [
        ("perf/api/", "perf/api/one.csv", at(2), None, None),
        ("perf/web/", "perf/web/a.csv", at(5), "perf/web/b.csv", at(5))]


def test_latest_object_and_prefixes_of_top_level_keys(spark):
    objects = _objects(spark, [("report.csv", 8, 3), ("perf/web/a.csv", 8, 2), ("perf/web/b.csv", 1, 4),
                               ("zz.csv", 2, 5), ("perf/web/x\ny/c", 0, 1)])
    # of equal times the smaller key is the newest
    assert _tuples(catalog.latest_object(objects)) == [("perf/web/a.csv", DAY + dt.timedelta(hours=8), "perf/web/")]
    top = objects.where("key not like 'perf%'")
    assert [(r.key, r.prefix) for r in catalog.latest_object(top).collect()] == [("report.csv", "")]
    assert [(r.prefix, r.objects, r.total_size) for r in catalog.object_prefixes(objects).orderBy("prefix").collect()] \
        == [("", 2, 8), ("perf/web/", 2, 6), ("perf/web/x\ny/", 1, 1)]


def test_keys_stamped_from_a_given_time(spark):
    runs = run_rows(spark, [{"run_id": "a", "suite": "web shop", "triggered_at": dt.datetime(2026, 1, 2, 3, 4, 5, 999999)},
                            {"run_id": "b", "triggered_at": dt.datetime(2026, 12, 31, 23, 59, 59)}])
    expected = [("a", "20260102030405", "perf/web shop/web shop_20260102030405.csv",
                 "comparison/compare-output_20260102030405.xlsx"),
                ("b", "20261231235959", "perf/web/web_20261231235959.csv",
                 "comparison/compare-output_20261231235959.xlsx")]
    assert _tuples(run_ops.timestamped_keys(spark, runs)) == expected
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")  # keys stay in UTC
    try:
        assert _tuples(run_ops.timestamped_keys(spark, runs)) == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
