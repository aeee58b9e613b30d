"""Join operators: anti-join loads, lookups with defaults and scalar attachments.

Dimension sides are small by nature and Spark broadcasts them through
``spark.sql.autoBroadcastJoinThreshold``, which checks the estimated size at planning
time and, with adaptive execution, the real size at run time; beyond it the join falls
back to a shuffle join. No side is ever hinted.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.operators.dedup import distinct_with_copies


def key_condition(left: DataFrame, right: DataFrame, keys: Sequence[str], null_safe: bool) -> Column:
    """Equality of ``keys`` between two frames; ``<=>`` when ``null_safe``."""
    parts = [left[k].eqNullSafe(right[k]) if null_safe else left[k] == right[k] for k in keys]
    return reduce(lambda a, b: a & b, parts)


def insert_absent(batch: DataFrame, history: DataFrame, keys: Sequence[str],
                  null_safe: bool = True) -> DataFrame:
    """Rows of ``batch`` whose key ``history`` does not hold (a left anti join).

    With ``null_safe`` a NULL key matches a stored NULL key, so loading the same batch
    twice adds nothing; otherwise SQL semantics apply and NULL keys never match.

    Only the key columns of the history are read, and they are first reduced to the
    keys the batch holds with a semi join. A daily batch is small next to the history,
    so Spark broadcasts its keys (by its size check) and the history is filtered where
    it is scanned, without being shuffled; only matching keys meet the anti join.
    """
    hist = history.select(*keys)
    probe = batch.select(*[F.col(k).alias(f"__probe_{i}") for i, k in enumerate(keys)])
    on_probe = [hist[k].eqNullSafe(probe[f"__probe_{i}"]) if null_safe else hist[k] == probe[f"__probe_{i}"]
                for i, k in enumerate(keys)]
    hits = hist.join(probe, reduce(lambda a, b: a & b, on_probe), "left_semi")
    return batch.join(hits, key_condition(batch, hits, keys, null_safe), "left_anti")


def lookup_with_default(df: DataFrame, lookup: DataFrame, on: str, values: Sequence[str],
                        default: str) -> DataFrame:
    """Left lookup of ``values`` by ``on`` (NULL matching NULL).

    Rows with no matching lookup row get ``default`` for every value; a matched NULL
    value stays NULL. ``lookup`` must hold one row per key.
    """
    marker = "__matched"
    right = lookup.select(F.col(on).alias("__key"), *values, F.lit(True).alias(marker))
    joined = df.join(right, df[on].eqNullSafe(right["__key"]), "left")
    out = joined.select(
        *[df[c] for c in df.columns],
        *[F.when(F.col(marker).isNull(), F.lit(default)).otherwise(F.col(v)).alias(v) for v in values],
    )
    return out


def attach_scalar(df: DataFrame, lookup: DataFrame, cond: Column, columns: dict[str, str]) -> DataFrame:
    """Adds columns holding single values read from ``lookup`` where ``cond`` holds.

    Each value is an uncorrelated scalar subquery, run once per query: no matching row
    gives NULL and several matching rows raise an error.
    """
    picked = lookup.where(cond)
    return df.select("*", *[picked.select(src).scalar().alias(name) for name, src in columns.items()])


# Copies of one row that a single task writes out together.
COPIES_PER_PIECE = 100_000


def lookup_with_copies(facts: DataFrame, lookup: DataFrame, fact_keys: Sequence[str], lookup_keys: Sequence[str],
                       how: str = "inner", piece: int = COPIES_PER_PIECE) -> DataFrame:
    """Joins facts to a lookup holding at most one row per key, each distinct fact row once.

    A row stored many times would send all its copies to one task of the join. Equal rows
    are therefore counted first, which happens mostly before the shuffle, and the copies
    are written out after the join, in pieces that are dealt over all tasks. The result is
    the plain equi-join (``how`` is 'inner' or 'left').
    """
    if how not in ("inner", "left"):
        raise ValueError("lookup_with_copies supports inner and left joins")
    rows = distinct_with_copies(facts, "__copies")
    on = reduce(lambda a, b: a & b, [rows[f] == lookup[k] for f, k in zip(fact_keys, lookup_keys)])
    last = F.floor((F.col("__copies") - 1) / piece)
    pieces = rows.join(lookup, on, how).withColumn("__piece", F.explode(F.sequence(F.lit(0).cast("long"), last)))
    size = F.least(F.lit(piece), F.col("__copies") - F.col("__piece") * piece).cast("int")
    dealt = pieces.repartition(*fact_keys, "__piece")
    return dealt.withColumn("__copy", F.explode(F.array_repeat(F.lit(True), size))).drop("__copies", "__piece", "__copy")
