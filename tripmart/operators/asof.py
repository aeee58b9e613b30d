"""As-of lookup: the latest value known at a point in time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_before(facts: DataFrame, history: DataFrame, key: str, at: Column, since: str, value: str, name: str) -> DataFrame:
    """Adds to each fact the ``value`` of its key's latest history row whose ``since`` is not after ``at``, as ``name``.

    It is NULL if there is none; facts without a key or a time match nothing. ``history`` holds one row per key and time.
    Both sides are merged in time order and the last value is carried forward. This costs one shuffle and
    one sort, where a join on a range would pair each fact with the whole past of its key.
    """
    columns = facts.columns
    known = history.where(F.col(key).isNotNull()).select(F.col(key).alias("__key"), F.col(since).alias("__at"), F.struct(value).alias("__known"))
    asked = facts.select(F.col(key).alias("__key"), at.alias("__at"), F.struct(*columns).alias("__fact"))
    merged = known.unionByName(asked, allowMissingColumns=True)
    so_far = Window.partitionBy("__key").orderBy(F.col("__at").asc_nulls_first(), F.col("__fact").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    carried = merged.withColumn("__known", F.last("__known", ignorenulls=True).over(so_far)).where("__fact is not null")
    return carried.select("__fact.*", F.col(f"__known.{value}").alias(name))
