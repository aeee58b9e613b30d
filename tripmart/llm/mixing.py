"""Mixing document sources to target weights by weighted fair queueing.

Each source sends its documents in a fixed shuffled order, and starts again at its end.
A document's virtual finish time is the number of words its source has sent by then,
divided by the source's target. Taking all documents in the order of these times, up to
the total budget, serves every source in proportion to its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.shared import WORD, stored

BUCKETS = 4096  # ordered parts of a long running total


def running_total(rows: DataFrame, value: str, bucket: Column, order: list[str], by: list[str]) -> DataFrame:
    """Adds ``total``: the sum of ``value`` over the rows of the same ``by`` up to this one in ``order``.

    ``bucket`` cuts the order into at most ``BUCKETS`` consecutive parts. Each part is
    summed by itself and then shifted by the sum of the parts before it, so that no task
    sorts more than a part of a large group.
    """
    rows = rows.withColumn("bucket", bucket)
    earlier = Window.partitionBy(*by).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (rows.groupBy(*by, "bucket").agg(F.sum(value).alias("part"))
              .select(*by, "bucket", F.coalesce(F.sum("part").over(earlier), F.lit(0)).alias("shift")))
    inside = Window.partitionBy(*by, "bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (rows.join(shifts, [*by, "bucket"]).withColumn("total", F.col("shift") + F.sum(value).over(inside))
            .drop("bucket", "shift"))


def source_targets(sizes: DataFrame, weights: tuple[int, ...], budget_share: float, most_passes: float) -> DataFrame:
    """The target of each source: (source, number, source_size, target, budget).

    ``sizes`` has (source, size). Weights are dealt to the sources in code point order,
    null last, again and again. A target stops at ``most_passes`` times the source's
    size, and what exceeds it is shared out again by weight. In order of capacity per
    weight, the first sources are full and all others get the same level per weight: the
    highest level that does not fill the source it is computed at. The table has one row
    for each source.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("number") % len(weights) + 1).cast("int"))
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("number", F.row_number().over(by_name) - 1).withColumn("weight", weight)
               .withColumn("most", F.col("source_size") * most_passes)
               .withColumn("budget", F.sum("source_size").over(Window.partitionBy()) * budget_share))
    fill = Window.orderBy(F.col("most") / F.col("weight"), "number")
    before, rest = fill.rowsBetween(Window.unboundedPreceding, -1), fill.rowsBetween(0, Window.unboundedFollowing)
    level = (F.col("budget") - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    leveled = sources.withColumn("level", level).withColumn("level", F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level")))
    target = F.least("most", F.coalesce(F.max("level").over(Window.partitionBy()) * F.col("weight"), "most"))
    return leveled.select("source", "number", "source_size", target.alias("target"), "budget")


def mix(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", weights: tuple[int, ...] = (3, 1, 2),
        budget_share: float = 1.5, passes: int = 2) -> DataFrame:
    """How many words the mix takes of each document: (doc_id, size, source_size, target, taken).

    The budget is ``budget_share`` times the words of all documents. Documents are taken
    whole, each at most ``passes`` times, so ``taken`` is a multiple of ``size``. A long
    document counts by its middle word, which keeps rounding to whole documents fair.
    Documents without words are never taken. Reruns give the same mix.
    """
    sizes = stored(docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"),
                               F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    targets = source_targets(sizes, weights, budget_share, float(passes))
    queued = (sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).drop("source")
              .withColumn("shuffled", F.xxhash64("doc_id")))
    part = F.shiftright("shuffled", 52)  # the highest 12 bits
    queued = stored(running_total(queued, "size", part, ["shuffled", "doc_id"], ["number"]))

    def finish(sent_before: Column) -> Column:
        return F.when((F.col("size") > 0) & (F.col("target") > 0), (sent_before + F.col("total") - F.col("size") / 2) / F.col("target"))

    times = queued.withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(passes - 1))))
    times = times.withColumn("time", finish(F.col("turn") * F.col("source_size"))).where("time is not null")
    times = times.select("doc_id", "turn", "size", "budget", "time")
    ordered = running_total(times, "size", F.floor(F.col("time") / (1 + F.col("time")) * BUCKETS), ["time", "doc_id", "turn"], [])
    end = ordered.where("total - size / 2 <= budget").agg(F.max("time")).first()[0]
    turns = sum((F.coalesce(finish(k * F.col("source_size")) <= F.lit(end), F.lit(False)).cast("long") for k in range(passes)), F.lit(0))
    return queued.select("doc_id", "size", "source_size", "target", (turns * F.col("size")).alias("taken"))
