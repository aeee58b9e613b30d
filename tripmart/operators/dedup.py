"""Top-1-per-key operators.

Every pick takes an explicit total order, so results never depend on partitioning or on
which copy of a row a task happens to see first. ``row_number() == 1`` plans as a
partial ``WindowGroupLimit`` before the shuffle and a final one after it: each map task
keeps only its best row per key, so a key stored millions of times ships one row per
task rather than all its copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__rank"

ColumnLike = Column | str


def first_per_key(df: DataFrame, keys: Sequence[ColumnLike], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first row in ``order``.

    NULL key values form a group of their own (NULL-safe grouping). ``order`` should
    make the pick total; ties left in it are broken arbitrarily by Spark.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def first_n_per_key(df: DataFrame, keys: Sequence[ColumnLike], order: Sequence[Column],
                    n: int, rank_col: str = "rank") -> DataFrame:
    """Up to ``n`` rows per key, numbered 1..n in ``order`` in ``rank_col``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def distinct_with_copies(df: DataFrame, count_col: str = "n_copies") -> DataFrame:
    """One row per distinct row (NULL equal to NULL) with the number of its copies.

    A hash aggregate with map-side partial counts: copies collapse before the shuffle.
    """
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_col))
