"""Storage listings as tables: prefixes, newest objects and release discovery.

Release discovery from a bucket listing: the newest object names the suite
folder and the two newest objects in it are the current and previous
release.  Here the listing is a DataFrame (``key``,
``last_modified``, ``size``, ...) and every step is a filter, aggregate or a
per-folder ranking, applied to all folders at once.  Ties on time go to the
smaller key (code-point order, which is how Spark compares strings).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadgate.functions.columns import parent_prefix, path_segment, top_folder, utc_format

SUITE_ROOT = "perf/"


def file_catalog(objects: DataFrame, prefix: str = SUITE_ROOT) -> DataFrame:
    """Objects whose key starts with ``prefix`` (nested keys and empty objects included)."""
    rows = objects if prefix == "" else objects.where(F.col("key").startswith(prefix))
    return rows.select("key", "last_modified", "size")


def latest_object(objects: DataFrame) -> DataFrame:
    """The newest object of the whole listing and the prefix it lies under."""
    newest = objects.orderBy(F.col("last_modified").desc(), F.col("key").asc()).limit(1)
    return newest.select("key", "last_modified", parent_prefix("key").alias("prefix"))


def object_prefixes(objects: DataFrame) -> DataFrame:
    """Objects grouped by their parent prefix: count, total size, newest time."""
    return (objects.groupBy(parent_prefix("key").alias("prefix"))
            .agg(F.count(F.lit(1)).alias("objects"), F.sum("size").cast("long").alias("total_size"),
                 F.max("last_modified").alias("newest")))


def storage_usage_by_prefix(spark: SparkSession, objects: DataFrame) -> DataFrame:
    """Objects and bytes per top-level folder, UTC month and storage class."""
    return (objects.groupBy(top_folder("key").alias("folder"),
                            utc_format(spark, F.col("last_modified"), "yyyy-MM").alias("month"),
                            "storage_class")
            .agg(F.count(F.lit(1)).alias("objects"), F.sum("size").cast("long").alias("bytes")))


def suite_folder_objects(objects: DataFrame) -> DataFrame:
    """Every object under a suite folder 'perf/S/' (nested keys included), with its folder."""
    first = path_segment("key", 1)
    has_three = F.size(F.split(F.col("key"), "/")) >= 3
    return (objects.where(F.col("key").startswith(SUITE_ROOT) & (first == "perf") & has_three)
            .withColumn("folder", F.concat(F.lit(SUITE_ROOT), path_segment("key", 2), F.lit("/"))))


def latest_n_objects(objects: DataFrame, n: int = 2) -> DataFrame:
    """Each suite folder's ``n`` most recently modified objects, newest first.

    ``row_number() <= n`` over a per-folder window lets Spark insert a
    group limit before the shuffle, so each task sends at most n rows per folder.
    """
    newest_first = Window.partitionBy("folder").orderBy(F.col("last_modified").desc(),
                                                        F.col("key").asc())
    ranked = suite_folder_objects(objects).withColumn("rank", F.row_number().over(newest_first))
    return ranked.where(F.col("rank") <= n).select("folder", "rank", "key", "last_modified")


def latest_two_runs(objects: DataFrame) -> DataFrame:
    """Per suite folder: newest object as current release, second newest as previous."""
    top = latest_n_objects(objects, 2)
    return (top.groupBy("folder").agg(
        F.max(F.when(F.col("rank") == 1, F.col("key"))).alias("current_key"),
        F.max(F.when(F.col("rank") == 1, F.col("last_modified"))).alias("current_modified"),
        F.max(F.when(F.col("rank") == 2, F.col("key"))).alias("previous_key"),
        F.max(F.when(F.col("rank") == 2, F.col("last_modified"))).alias("previous_modified")))


def unreferenced_objects(objects: DataFrame, summaries: DataFrame) -> DataFrame:
    """Objects no summary row points to, classified by why they exist."""
    referenced = summaries.select(F.col("object_key").alias("key")).distinct()
    kind = (F.when(F.col("size") == 0, F.lit("empty"))
            .when(F.col("key").contains("/old/"), F.lit("copy"))
            .when(F.col("key").startswith("comparison/"), F.lit("output"))
            .when(F.instr(F.col("key"), "/") == 0, F.lit("top_level"))
            .otherwise(F.lit("other")))
    return (objects.join(referenced, "key", "left_anti")
            .select("key", "last_modified", "size", kind.alias("kind")))
