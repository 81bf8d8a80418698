"""Mix sources to target weights by weighted fair queueing.

Each source deals out its documents in a shuffled order, again and again up to
``passes`` times.  A copy's virtual finish time is the words its source has dealt out by
then, divided by the source's target.  All copies are sorted by that time and the list is
cut where it reaches the budget, so every source stops near its target together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from loadgate.llm.shared import running_sum

SLOTS = 1 << 16
SORTED_ROWS = 1 << 20
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text):
    """Number of runs of characters other than ASCII white space; null counts as 0."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], passes: int = 3) -> DataFrame:
    """Targets by source: (source, source_rank, source_size, target).

    ``sizes`` has a row (source, size) for each document.  The sources, by code point and
    null last, take the ``weights`` in turn and share the sum of all sizes.  A target stops
    at ``passes`` times its source's size; the excess is shared out by weight again until no
    target is above.  So target = min(limit, level * weight), and the one level that spends
    the whole sum is found from running sums over the sources in order of limit / weight.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    each = sizes.groupBy("source").agg(F.sum("size").alias("source_size")) \
        .withColumn("weight", F.get(F.array(*map(F.lit, map(float, weights))),
                                    (F.row_number().over(order) - 1) % len(weights))) \
        .withColumn("limit", F.lit(passes) * F.col("source_size"))
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    level = (F.sum("source_size").over(Window.partitionBy())
             - F.coalesce(F.sum("limit").over(filling.rowsBetween(Window.unboundedPreceding, -1)),
                          F.lit(0))) \
        / F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    # the first level that stays under the limit of its own source holds for all that follow
    fits = F.when(F.col("level") * F.col("weight") <= F.col("limit"),
                  F.struct(F.col("limit") / F.col("weight"), "source_rank", "level"))
    return each.withColumn("source_rank", F.row_number().over(order)) \
        .withColumn("level", level) \
        .withColumn("level", F.min(fits).over(Window.partitionBy())["level"]) \
        .select("source", "source_rank", "source_size",
                F.least(F.col("limit").cast("double"),
                        F.coalesce(F.col("level") * F.col("weight"), F.lit(0.0))).alias("target"))


def _cut(copies: DataFrame, budget: int) -> Row | None:
    """The finish time and key of the copy over the budget, in their order; null if all fit.

    Copies are summed in slots of finish time.  The slot in which the budget runs out is cut
    into finer ones, until the copies of one slot are few enough to be sorted.
    """
    start, width = 0.0, 1.0 / SLOTS
    while True:
        slot = F.least(F.floor((F.col("finish") - start) / width), F.lit(4 * SLOTS))
        slots = copies.groupBy(slot.alias("slot")).agg(F.sum("size").alias("words"), F.count("*").alias("rows"))
        last = slots.withColumn("end", F.sum("words").over(Window.orderBy("slot"))) \
            .where(F.col("end") > budget).orderBy("slot").first()
        if last is None:
            return None
        copies, budget = copies.where(slot == last["slot"]), budget - last["end"] + last["words"]
        start, width = start + last["slot"] * width, width / SLOTS
        if last["rows"] <= SORTED_ROWS or start + width == start:
            break
    upto = Window.orderBy("finish", "key").rowsBetween(Window.unboundedPreceding, 0)
    return copies.withColumn("words", F.sum("size").over(upto)).where(F.col("words") > budget) \
        .agg(F.min(F.struct("finish", "key")).alias("cut")).first()["cut"]


def mix_sources(documents: DataFrame, targets: DataFrame, rows: int, passes: int = 3,
                seed: int = 0) -> DataFrame:
    """Say how often the mix takes each document.

    ``documents`` has the columns source, size and key (a 64-bit hash that shuffles), and any
    others inside a struct named ``row``; ``targets`` comes from ``source_targets`` and
    ``rows`` is the number of documents.  Adds source_size, target, ``copies`` (0 to
    ``passes``) and ``finish``, the virtual finish time of the first copy.  Null sources are a
    source of their own, documents without words are never taken, repeated rows count each,
    and an empty table gives an empty result.
    """
    ranked = documents.withColumn("key", F.xxhash64("key", F.lit(seed))) \
        .join(targets.select("source_rank", F.col("source").alias("_source")),
              F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    shuffled = running_sum(ranked, ["source_rank"], "key", F.col("size"), "dealt", rows)
    dealt = shuffled.join(targets.drop("source"), "source_rank")
    finish = lambda n: (n * F.col("source_size") + F.col("dealt") + F.col("size")) \
        / F.col("target")
    # a source never deals more passes than its target and the document over it need
    deal = F.when((F.col("size") > 0) & (F.col("target") > 0), F.sequence(F.lit(0), F.least(
        F.lit(passes - 1), F.floor(F.col("target") / F.col("source_size")).cast("int"))))
    copies = dealt.select("key", "size", F.explode(deal).alias("n"), "source_size", "dealt",
                          "target").select("key", "size", finish(F.col("n")).alias("finish"))
    cut = _cut(copies, targets.agg(F.sum("source_size")).first()[0] or 0)

    def taken(n):
        if cut is None:
            return F.lit(True)
        return (finish(n) < cut["finish"]) | ((finish(n) == cut["finish"])
                                              & (F.col("key") < cut["key"]))

    return dealt.withColumn("copies", F.coalesce(F.size(F.filter(deal, taken)), F.lit(0))) \
        .withColumn("copies", F.greatest("copies", F.lit(0))) \
        .withColumn("finish", finish(F.lit(0)))
