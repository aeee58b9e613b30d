"""Finds and removes benchmark passages in training documents.

Every run of ``length`` consecutive terms of a benchmark item is a window. The windows are
hashed into one sorted array, which each worker holds while the documents stream past: the
hashes of all term runs of a document are looked up at once, and each hit is verified term
by term. Documents are never shuffled.

A benchmark of more than ``terms.PART_BYTES`` of text is looked up part by part, so that
what a worker holds stays bounded; the finds of the parts are then merged per document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.llm import terms
from tripmart.llm.shared import slices, stored

LENGTH = 10
BLOCK = 1_000_000  # term runs whose hashes are looked up at once
SPANS = T.ArrayType(T.StructType([T.StructField("first", T.IntegerType()), T.StructField("end", T.IntegerType())]))
_SPANS = pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())]))
_FOUND = pa.struct([("n_words", pa.int64()), ("spans", _SPANS), ("items", pa.list_(pa.string()))])


class Windows:
    """Term runs of one length, found by hash, each with the items that hold it."""

    def __init__(self, runs: np.ndarray, owners: np.ndarray):
        self.runs, where = np.unique(runs, axis=0, return_inverse=True)
        self.length, self.factor, hashes = runs.shape[1], 0x9E3779B97F4A7C15, np.zeros(2, np.uint64)
        while len(np.unique(hashes)) < len(self.runs) or not hashes.any():  # another factor parts runs that share a hash
            self.factor = (self.factor * 0xD1342543DE82EF95 + 2) % 2**64 | 1
            hashes = self._hash(self.runs.T)
        order = np.argsort(hashes)
        self.hashes, self.runs = hashes[order], self.runs[order]
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        pairs = np.unique(np.stack([place[where.ravel()], owners]), axis=1)
        self.items = np.split(pairs[1], np.flatnonzero(np.diff(pairs[0])) + 1)

    def _hash(self, columns) -> np.ndarray:
        return reduce(lambda h, ids: h * np.uint64(self.factor) + ids.astype(np.uint64) + np.uint64(1), columns, np.uint64(0))

    def find(self, ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Where windows start in ``ids``, block by block: (positions, windows)."""
        for at in range(0, len(ids) - self.length + 1, BLOCK):
            part = ids[at:at + BLOCK + self.length - 1]
            known = np.concatenate([[0], np.cumsum(part >= 0)])
            start = np.flatnonzero(known[self.length:] - known[:-self.length] == self.length)
            hashes = self._hash(part[start + j] for j in range(self.length))
            window = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            hit = self.hashes[window] == hashes
            start, window = start[hit], window[hit]
            same = (part[start[:, None] + np.arange(self.length)] == self.runs[window]).all(axis=1)
            yield start[same] + at, window[same]


class Benchmark:
    """The windows of some benchmark items."""

    def __init__(self, items: list[Row], length: int):
        self.ids: dict[bytes, int] = {}
        self.names = [None if i.item_id is None else str(i.item_id) for i in items]
        runs: dict[int, list[tuple[np.ndarray, int]]] = {}
        for owner, item in enumerate(items):
            text = item.text.encode()
            for term in terms.separated(text).split():
                self.ids.setdefault(term, len(self.ids))
            ids = terms.term_ids(text, self.ids)
            if len(ids):
                runs.setdefault(min(length, len(ids)), []).append((sliding_window_view(ids, min(length, len(ids))), owner))
        self.windows = [Windows(np.concatenate([r for r, _ in found]), np.repeat([o for _, o in found], [len(r) for r, _ in found]))
                        for _, found in sorted(runs.items())]

    def scan(self, texts: list[bytes | None]) -> list[tuple[int, list[tuple[int, int]], list[str]]]:
        """For each text its number of terms, the merged spans of terms that windows cover, and the items found."""
        out = []
        for part in slices([len(t or b"") for t in texts], terms.SLICE_BYTES):
            ids = [terms.term_ids(t, self.ids) for t in texts[part]]
            joined = np.concatenate([x for i in ids for x in (i, [-1])]).astype(np.int32)
            first = np.cumsum([0] + [len(i) + 1 for i in ids])
            found: list[tuple[list, set]] = [([], set()) for _ in ids]
            for windows in self.windows:
                for start, window in windows.find(joined):
                    for row, at, w in zip(np.searchsorted(first, start, "right") - 1, start.tolist(), window.tolist(), strict=True):
                        found[row][0].append((at - first[row], at - first[row] + windows.length))
                        found[row][1].update(windows.items[w].tolist())
            out += [(len(i), _merged(spans), sorted({self.names[o] for o in owners} - {None})) for i, (spans, owners) in zip(ids, found, strict=True)]
        return out


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for first, end in sorted(spans):
        if merged and first <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((int(first), int(end)))
    return merged


def _as_structs(spans: list[tuple[int, int]]) -> list[dict[str, int]]:
    return [{"first": first, "end": end} for first, end in spans]


def _scanner(docs: DataFrame, items: list[Row], length: int) -> Callable[[str], Column]:
    held = docs.sparkSession.sparkContext.broadcast(Benchmark(items, length))

    @F.arrow_udf(f"n_words long, spans {SPANS.simpleString()}, items array<string>")
    def scan(texts: pa.Array) -> pa.Array:
        found = held.value.scan(texts.cast(pa.binary()).to_pylist())
        return pa.array([{"n_words": n, "spans": _as_structs(spans), "items": names} for n, spans, names in found], _FOUND)

    return scan


@F.arrow_udf(SPANS)
def _merge(spans: pa.Array) -> pa.Array:
    return pa.array([_as_structs(_merged([(s["first"], s["end"]) for s in row])) for row in spans.to_pylist()], _SPANS)


@F.arrow_udf(T.StringType())
def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """The texts without the terms of their spans and what stands between these."""
    out = []
    for text, gone in zip(texts.cast(pa.binary()).to_pylist(), spans.to_pylist(), strict=True):
        if gone:
            term = np.concatenate([[False], np.frombuffer(terms.separated(text), np.uint8) != 32, [False]])
            first, end = np.flatnonzero(term[1:] & ~term[:-1]), np.flatnonzero(term[:-1] & ~term[1:])
            at, kept = 0, []
            for s in gone:
                kept.append(text[at:first[s["first"]]])
                at = end[s["end"] - 1]
            text = b"".join([*kept, text[at:]])
        out.append(text)
    return pa.array(out, pa.binary()).cast(pa.string())


def find_benchmark(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH,
                   part_bytes: int = terms.PART_BYTES) -> DataFrame:
    """Finds the passages of ``benchmark`` (item_id, text) in documents: (doc_id, text, n_words, spans, items), one row per document.

    A passage is ``length`` consecutive terms of an item, or all terms of an item that has
    fewer. ``spans`` lists the runs of terms covered by passages, as [first, end) term
    numbers, and ``items`` the ids of the items found, as text. A null or empty text has no terms and no
    finds; an item without terms is never found, and one without an id is found but not listed.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    parts = terms.item_parts(benchmark.select("item_id", "text"), part_bytes)
    scans = [_scanner(docs, items, length)("text").alias("found") for items in parts]
    if len(scans) == 1:
        return rows.select("*", scans[0]).select("doc_id", "text", "found.*")
    rows = stored(rows.withColumn("row_key", F.monotonically_increasing_id()))
    found = reduce(DataFrame.union, [rows.select("row_key", scan).select("row_key", "found.*") for scan in scans])
    merged = found.groupBy("row_key").agg(F.first("n_words").alias("n_words"), F.flatten(F.collect_list("spans")).alias("spans"),
                                          F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    return rows.join(merged, "row_key").select("doc_id", "text", "n_words", _merge("spans").alias("spans"), "items")


def without_benchmark(docs: DataFrame, benchmark: DataFrame, whole_documents: bool = False, **options) -> DataFrame:
    """Documents without benchmark passages: (doc_id, text).

    Cuts the passages out of the texts, or with ``whole_documents`` drops each document that
    holds any. ``options`` are those of ``find_benchmark``. Documents without finds stay as they are.
    """
    found = find_benchmark(docs, benchmark, **options)
    if whole_documents:
        return found.where(F.size("spans") == 0).select("doc_id", "text")
    return found.select("doc_id", _cut("text", "spans").alias("text"))
