"""Helpers the operators of this subpackage share."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadgate.session import scratch_path

BLOCK_ROWS = 4096


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back.

    Cuts the lineage, so later stages survive a lost executor without
    computing ``df`` again and see the same rows every time.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def file_system(uri: str):
    """The file system of a scratch folder and the folder's path there."""
    from pyarrow import fs

    if uri.startswith("file:"):
        uri = "/" + uri[5:].lstrip("/")
    for hadoop_name in ("s3a://", "s3n://"):  # the same storage under Hadoop's names
        uri = uri.replace(hadoop_name, "s3://", 1) if uri.startswith(hadoop_name) else uri
    return fs.FileSystem.from_uri(uri)


def numbered(df: DataFrame, order: list[Column], name: str, folder: str) -> DataFrame:
    """Add ``name``: the row's place, from 0, in the order of all rows.

    Rows are sorted in ranges.  A row's place is its place in its range after all rows of
    earlier ranges, so only the sizes of the ranges meet in one task.
    """
    ranges = staged(df.repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("_range", F.spark_partition_id())
                    .withColumn("_place", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)),
                    folder)
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy("_range").agg(F.count("*").alias("_rows")) \
        .select("_range", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    return ranges.join(starts, "_range").withColumn(name, F.col("_start") + F.col("_place")) \
        .drop("_range", "_place", "_start")


def running_sum(df: DataFrame, groups: list[str], key: str, value: Column, name: str,
                rows: int) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows before this one in its group.

    Rows are ordered by ``key``, a 64-bit hash.  The hash range is cut into
    blocks of about ``BLOCK_ROWS`` of all ``rows``; each block is summed on its
    own and the totals of earlier blocks are added, so no group meets in one task.
    """
    bits = max(0, math.ceil(math.log2(max(1, rows) / BLOCK_ROWS)))
    block = F.shiftrightunsigned(key, 64 - bits) if bits else F.lit(0).cast("long")
    keyed = df.withColumn("_block", block).withColumn("_value", value)
    by = [*groups, "_block"]
    totals = keyed.groupBy(*by).agg(F.sum("_value").alias("_total"))
    before = Window.partitionBy(*(groups or [F.lit(0)])).orderBy("_block") \
        .rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select(*by, F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_base"))
    within = Window.partitionBy(*by).orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    return keyed.withColumn(name, F.coalesce(F.sum("_value").over(within), F.lit(0))) \
        .join(bases, by).withColumn(name, F.col(name) + F.col("_base")) \
        .drop("_block", "_value", "_base")
