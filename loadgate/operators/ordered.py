"""Order-dependent scans that stay distributed under skew.

A window partitioned by run alone would put a whole run in one task, and one
run may hold a large share of all rows.  ``prefix_max`` instead splits each
key into blocks that follow the order (for example ``seq // 65536`` or one
minute of ``start_ms``).  Each block is scanned by its own window, and the
maximum of all earlier blocks is carried in from a small per-block table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def prefix_max(df: DataFrame, keys: list[str], order: list[Column], block: Column,
               value: Column, out: str, inclusive: bool = False) -> DataFrame:
    """Add ``out``: the largest ``value`` over earlier rows of the same ``keys``.

    ``order`` must order rows completely within a key, and ``block`` must not
    decrease along that order.  With ``inclusive`` the current row counts too.
    Keys must be non-null.  The result is null for a key's first row unless
    ``inclusive`` is set.
    """
    df = df.withColumn("_block", block).withColumn("_value", value)
    per_block = df.groupBy(*keys, "_block").agg(F.max("_value").alias("_block_max"))
    earlier_blocks = Window.partitionBy(*keys).orderBy("_block") \
        .rowsBetween(Window.unboundedPreceding, -1)
    carry = per_block.select(*keys, "_block",
                             F.max("_block_max").over(earlier_blocks).alias("_carry"))
    frame_end = 0 if inclusive else -1
    in_block = Window.partitionBy(*keys, "_block").orderBy(*order) \
        .rowsBetween(Window.unboundedPreceding, frame_end)
    return (df.join(carry, [*keys, "_block"], "left")
            .withColumn(out, F.greatest(F.max("_value").over(in_block), F.col("_carry")))
            .drop("_block", "_value", "_carry"))
