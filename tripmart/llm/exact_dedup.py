"""Exact deduplication by counting quotient filters, with a byte-by-byte check.

A counting quotient filter splits each 64-bit fingerprint into a quotient, which says
where it is filed, and a remainder, which is stored there in sorted order with a count.
Each partition builds its own filter. Since whole fingerprints are kept, filters merge
without loss: the remainders filed under one quotient are merged and their counts added.
Only documents whose fingerprint counts more than one are then compared as text.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.shared import stored

REMAINDERS = 16_384  # fingerprints that one quotient holds on average


def _added(values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorts values and adds the counts of equal ones."""
    order = np.argsort(values, kind="stable")
    values, counts = values[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.array([], int)
    return values[first], np.add.reduceat(counts, first) if len(first) else counts


def repeated_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """The values of the single long column ``fingerprint`` that occur more than once, with their ``count``."""
    rows = fingerprints.count()
    quotient_bits = max(1, ceil(log2(rows / REMAINDERS))) if rows else 1
    shift = np.uint64(64 - quotient_bits)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, counts = np.array([], np.uint64), np.array([], np.int64)
        for batch in batches:
            more = batch["fingerprint"].to_numpy(zero_copy_only=False).view(np.uint64)
            values, counts = _added(np.concatenate([values, more]), np.concatenate([counts, np.ones(len(more), np.int64)]))
        quotients = (values >> shift).astype(np.int64)
        first = np.flatnonzero(np.diff(quotients, prepend=-1))
        remainders = values & ((np.uint64(1) << shift) - np.uint64(1))
        runs = list(zip(np.split(remainders, first[1:]), np.split(counts, first[1:]), strict=True)) if len(first) else []
        yield pa.record_batch([pa.array(quotients[first]), pa.array([r.tobytes() for r, _ in runs], pa.binary()),
                               pa.array([c.tobytes() for _, c in runs], pa.binary())], ["quotient", "remainders", "counts"])

    def merge(runs: pa.Table) -> pa.Table:
        remainders = np.frombuffer(b"".join(runs["remainders"].to_pylist()), np.uint64)
        values, counts = _added(remainders, np.frombuffer(b"".join(runs["counts"].to_pylist()), np.int64))
        values = (np.uint64(runs["quotient"][0].as_py()) << shift | values)[counts > 1]
        return pa.table({"fingerprint": values.view(np.int64), "count": counts[counts > 1]})

    return (fingerprints.mapInArrow(build, "quotient long, remainders binary, counts binary")
            .groupBy("quotient").applyInArrow(merge, "fingerprint long, count long"))


def exact_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups documents with equal text: (doc_id, keep_id, group_size, kept, text_sha256), one row per document.

    Of equal texts the row with the largest id stays. A null text counts as empty. Rows
    that repeat an id and its text stay or go together; null ids rank below all others.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    marked = rows.withColumn("fingerprint", F.xxhash64("text"))
    suspects = marked.join(repeated_fingerprints(marked.select("fingerprint")), "fingerprint", "left_semi")
    # Grouping by the text itself compares bytes; each task first reduces its own copies to one row.
    groups = stored(suspects.groupBy("text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
                    .where("group_size > 1").select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"))
    found = rows.select("doc_id", F.sha2("text", 256).alias("text_sha256")).join(groups, "text_sha256", "left")
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return found.select("doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
                        F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256")
