"""Helpers shared by the text operators."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.sources.store import warehouse_root

# A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame) -> DataFrame:
    """Writes ``df`` once to the cluster's shared folder and returns it read back.

    This cuts the lineage: a lost executor costs only the tasks that read from it, and a
    result used several times is computed once. The folder goes when the application ends.
    """
    spark = df.sparkSession
    path = f"{warehouse_root(spark)}/scratch-{uuid.uuid4().hex}"
    df.write.parquet(path)
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(target)
    return spark.read.schema(df.schema).parquet(path)


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all documents that no model may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def slices(sizes: Sequence[int], most: int) -> Iterator[slice]:
    """Cuts consecutive rows into slices of at most ``most`` in total size; a larger row stands alone."""
    start = total = 0
    for i, size in enumerate(sizes):
        if i > start and total + size > most:
            yield slice(start, i)
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield slice(start, len(sizes))


def in_paired_parts(rows: DataFrame, keys: list[str], spread: str, most: int) -> DataFrame:
    """Prepares groups whose rows must all meet, so that no task holds a whole large group.

    Each group of ``keys`` is cut into parts of about ``most`` rows by a hash of the
    column ``spread``. A row is repeated for every part, its own included, so that
    grouping by ``keys``, ``low_part`` and ``high_part`` brings each pair of parts together.
    ``keys`` must have a bounded number of values, whose counts form a small table.
    """
    parts = rows.groupBy(*keys).agg(F.ceil(F.count("*") / most).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64(spread), F.col("parts")).cast("int")
    return (rows.join(parts, keys).withColumn("own", own).withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
            .withColumn("low_part", F.least("own", "other")).withColumn("high_part", F.greatest("own", "other"))
            .drop("parts", "own", "other"))


def group_bits(rows: int, per_group: int) -> int:
    """How many leading bits of a hash cut ``rows`` into groups of about ``per_group`` (16 at most)."""
    return min(16, max(1, ceil(log2(max(rows, 1) / per_group)))) if rows > per_group else 1
