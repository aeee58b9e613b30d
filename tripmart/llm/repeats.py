"""Removal of long byte strings that repeat anywhere in a corpus, by distributed prefix doubling.

A suffix array is built by ranking all positions by a short prefix, pairing ranks at
growing offsets and ranking again. To find repeats, only equality of ranks matters, and a
position whose rank is unique can be dropped at once. Here a rank is a hash of the prefix,
and three rounds grow it:

1. Each window of the full length picks one position in it, by the lowest rank of a short
   prefix. Equal windows pick alike, so about one position in 75 stands for all windows.
   Positions whose short prefix is unique in the corpus are dropped.
2. Neighbouring windows with the same pick form a run. Runs whose whole text occurs again
   are settled: every window in them repeats.
3. The windows of the remaining runs, mostly at the ends of repeated passages, are ranked
   by their full length, together with one copy of each settled run of the same prefix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.shared import group_bits, in_paired_parts, stored

PREFIX_SHARE = 4  # the short prefix is this part of the full length
PIECE = 1_000_000  # windows looked at once
GROUP_RUNS = 2_000  # runs whose windows are ranked together, on average
TASK_RUNS = 20_000
_RANDOM = np.random.default_rng(20_240_215)
_BYTE = _RANDOM.integers(0, 2 ** 64, 256, np.uint64)
_BASE = int(_RANDOM.integers(0, 2 ** 63)) * 2 + 1


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class Hasher:
    """Names all substrings of one length by 64-bit polynomial hashes."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def names(self, data: np.ndarray, length: int) -> np.ndarray:
        """The name of ``data[i:i + length]`` for every i."""
        n = len(data)
        if len(self.up) < n:
            size = max(n, 2 * len(self.up))
            self.up, self.down = _powers(_BASE, size), _powers(pow(_BASE, -1, 2 ** 64), size)
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[data] * self.up[:n], dtype=np.uint64)])
        found = (total[length:] - total[:-length]) * self.down[:n - length + 1]
        found ^= found >> np.uint64(32)
        return found * np.uint64(0x9E3779B97F4A7C15)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    left = np.minimum.accumulate(blocks, 1).ravel()
    right = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(right[:n - width + 1], left[width - 1:n])


def runs(data: bytes, length: int, prefix: int, hasher: Hasher) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Windows of ``length`` bytes, grouped by the sampled position they hold: (first window, windows, name there).

    Each window chooses the position in it whose ``prefix`` bytes have the lowest name,
    so equal windows choose alike wherever they stand.
    """
    whole = np.frombuffer(data, np.uint8)
    for at in range(0, len(data) - length + 1, PIECE):
        part = whole[at:at + PIECE + length - 1]
        names = hasher.names(part, prefix)
        packed = (names & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(names), dtype=np.uint64)
        chosen = (sliding_minimum(packed, length - prefix + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        first = np.flatnonzero(np.diff(chosen, prepend=-1))
        yield first + at, np.diff(np.append(first, len(chosen))), names[chosen[first]]


def _runs_of(docs: DataFrame, length: int, with_place: bool) -> DataFrame:
    """The runs of all documents: ``name`` of the picked prefix and, if asked for, place and content hash."""
    prefix = max(1, length // PREFIX_SHARE)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            for doc, text in zip(batch["doc_id"], batch["text"], strict=True):
                data = (text.as_py() or "").encode()
                for first, windows, names in runs(data, length, prefix, hasher):
                    columns = {"name": names.view(np.int64)}
                    if with_place:
                        ends = (first + windows + length - 1).tolist()
                        content = np.array([xxhash.xxh3_64_intdigest(data[a:b]) for a, b in zip(first.tolist(), ends, strict=True)], np.uint64)
                        columns |= {"content": content.view(np.int64), "doc_id": pa.repeat(doc, len(first)), "start": first, "windows": windows}
                    yield pa.record_batch(columns)

    place = f", content long, doc_id {dict(docs.dtypes)['doc_id']}, start long, windows long" if with_place else ""
    return docs.mapInArrow(cut, "name long" + place)


def repeated_windows(docs: DataFrame, length: int) -> DataFrame:
    """Ranges of window starts whose ``length`` bytes also start elsewhere: (doc_id, start, windows).

    ``docs`` has (doc_id, text), where no doc_id is null.
    """
    common = _runs_of(docs, length, False).groupBy("name").count().where("count > 1").select("name")
    alive = stored(_runs_of(docs, length, True).join(common, "name", "left_semi"))
    contents = stored(alive.groupBy("name", "content").agg(F.count("*").alias("copies"), F.min(F.struct("doc_id", "start", "windows")).alias("at")))
    settled = alive.join(contents.where("copies > 1").select("name", "content"), ["name", "content"], "left_semi")

    unsettled = contents.where("copies = 1").select("name").distinct()
    wanted = (contents.join(unsettled, "name", "left_semi").groupBy("at.doc_id")
              .agg(F.collect_list(F.struct("name", "at.start", "at.windows", "copies")).alias("runs")))
    bits = group_bits(contents.count(), GROUP_RUNS)
    texts = (docs.join(wanted, "doc_id").select("doc_id", F.encode("text", "UTF-8").alias("data"), F.explode("runs").alias("run"))
             .select("doc_id", "run.*", F.expr(f"substring(data, int(run.start) + 1, int(run.windows) + {length - 1})").alias("data"))
             .withColumn("key", F.shiftrightunsigned("name", 64 - bits)))

    def rank(group: pa.Table) -> pa.Table:
        hasher, windows = Hasher(), group["windows"].to_numpy()
        names = np.concatenate([hasher.names(np.frombuffer(d, np.uint8), length) for d in group["data"].to_pylist()])
        _, which, count = np.unique(names, return_inverse=True, return_counts=True)
        run = np.repeat(np.arange(len(windows)), windows)
        offset = np.arange(len(run)) - np.repeat(np.cumsum(windows) - windows, windows)
        found = np.flatnonzero((count[which] > 1) & (group["copies"].to_numpy() == 1)[run])
        first = np.flatnonzero((np.diff(found, prepend=-2) != 1) | (np.diff(run[found], prepend=-1) != 0))
        at = found[first]
        return pa.table({"doc_id": group["doc_id"].take(pa.array(run[at])), "start": group["start"].to_numpy()[run[at]] + offset[at],
                         "windows": np.diff(np.append(first, len(found)))})

    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, start long, windows long"
    partly = in_paired_parts(texts, ["key"], "data", TASK_RUNS).groupBy("key", "low_part", "high_part").applyInArrow(rank, schema)
    return settled.select("doc_id", "start", "windows").union(partly)


def without_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 200) -> DataFrame:
    """Removes every byte covered by a string of ``length`` bytes that also starts anywhere else.

    Returns (doc_id, n_bytes, n_removed, n_spans, kept): the document's size in UTF-8
    bytes, the removed bytes and their unbroken stretches, and the remaining bytes, which
    may begin or end within a character. All copies of a repeat go, the first included,
    and repeats are judged on the texts as given. Null counts as empty. Ids should be
    unique: rows that share an id share their removals. Rows without an id stay whole.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    # Rows without an id get a stored number, so that each has a place of its own.
    unnamed = stored(rows.where("doc_id is null").withColumn("row", F.monotonically_increasing_id()))
    placed = rows.where("doc_id is not null").withColumn("row", F.lit(-1).cast("long")).union(unnamed)
    ranges = (repeated_windows(placed.select(F.struct("doc_id", "row").alias("doc_id"), "text"), length)
              .select("doc_id.doc_id", "start", "windows").where("doc_id is not null").groupBy("doc_id")
              .agg(F.collect_list("start").alias("starts"), F.collect_list("windows").alias("windows")))

    @F.arrow_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def cut(texts: pa.Array, starts: pa.Array, windows: pa.Array) -> pa.Array:
        out = []
        for t, first, count in zip(texts, starts, windows, strict=True):
            data = np.frombuffer((t.as_py() or "").encode(), np.uint8)
            edge = np.zeros(len(data) + 1, np.int64)
            if first.is_valid:
                a = np.minimum(first.values.to_numpy(), len(data))
                np.add.at(edge, a, 1)
                np.add.at(edge, np.minimum(a + count.values.to_numpy() + length - 1, len(data)), -1)
            gone = edge.cumsum()[:-1] > 0
            spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            out.append({"n_bytes": len(data), "n_removed": int(gone.sum()), "n_spans": spans, "kept": data[~gone].tobytes()})
        return pa.array(out, pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))

    return rows.join(ranges, "doc_id", "left").select("doc_id", cut("text", "starts", "windows").alias("cut")).select("doc_id", "cut.*")
