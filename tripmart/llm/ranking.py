"""Ranked lexical search: the documents that best match each item of a query set.

Only the items' own terms can earn a document score. So each document is reduced to a bag,
the counts of these terms, and to its length norm. Documents with equal bags and norms score
alike for every item: they form one class, which is scored once, and stands for
its members in ascending id. Copies, however many, thus cost one scoring.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.llm import terms
from tripmart.llm.shared import stored
from tripmart.operators import first_n_per_key

SCORES = 2_000_000  # class and item pairs scored at once
BAG = ["norm", "bag_hash", "ids", "counts"]


def _bags(docs: DataFrame, ids: dict[bytes, int]) -> DataFrame:
    """(doc_id, n_terms, ids, counts) of each document with a term; only terms of ``ids`` are in the bag."""
    held = docs.sparkSession.sparkContext.broadcast(ids)

    @F.arrow_udf("n_terms long, ids array<int>, counts array<int>")
    def bag(texts: pa.Array) -> pa.Array:
        sizes, found, counts, ends = [], [], [], [0]
        for text in texts.cast(pa.binary()).to_pylist():
            all_terms = terms.term_ids(text, held.value)
            ids, n = np.unique(all_terms[all_terms >= 0], return_counts=True)
            sizes.append(len(all_terms))
            found.append(ids)
            counts.append(n)
            ends.append(ends[-1] + len(ids))
        lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([[], *x]).astype(np.int32))) for x in (found, counts)]
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), *lists], ["n_terms", "ids", "counts"])

    return docs.select("doc_id", bag("text").alias("bag")).select("doc_id", "bag.*").where("n_terms > 0")


def _leading(item: np.ndarray, score: np.ndarray, doc: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    """The places of the ``top`` best entries of each item, by score, then by ascending document, and their ranks from 0."""
    order = np.lexsort((doc, -score, item))
    first = np.flatnonzero(np.diff(item[order], prepend=-1))
    rank = np.arange(len(order)) - np.repeat(first, np.diff(np.append(first, len(order))))
    return order[rank < top], rank[rank < top]


class _Best:
    """The ``top`` best documents of each item so far."""

    def __init__(self, items: int, top: int):
        self.top, self.least = top, np.ones(items, np.int64)
        self.item, self.score, self.doc = (np.array([], np.int64) for _ in range(3))

    def add(self, scores: np.ndarray, members: pa.ListArray) -> None:
        """Takes the scores of some classes (one row each) and their members in ascending order."""
        ends, docs = members.offsets.to_numpy(), members.values.to_numpy()
        row, item = np.nonzero(scores >= self.least)
        leading, _ = _leading(item, scores[row, item], docs[ends[row]], self.top)
        row, item = row[leading], item[leading]
        size = np.diff(ends)[row]
        place = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        new = np.repeat(item, size), np.repeat(scores[row, item], size), docs[np.repeat(ends[row], size) + place]
        found = [np.concatenate(x) for x in zip((self.item, self.score, self.doc), new, strict=True)]
        leading, rank = _leading(*found, self.top)
        self.item, self.score, self.doc = (x[leading] for x in found)
        last = rank == self.top - 1
        self.least[self.item[last]] = self.score[last]


def _search(docs: DataFrame, items: list[Row], id_type: T.DataType, top: int) -> DataFrame:
    """The best documents for the items of one part: (item_id, rank, doc_id, score)."""
    wanted: dict[object, set[bytes]] = {}
    for item in items:
        wanted.setdefault(item.item_id, set()).update(terms.separated(item.text.encode()).split())
    names = [name for name, found in wanted.items() if found]
    ids = {term: i for i, term in enumerate(sorted(set().union(*wanted.values())))}
    bags = stored(_bags(docs, ids))
    n_docs, n_terms = bags.agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(1))).first()
    held_by = np.zeros(len(ids), np.int64)
    for term, n in bags.select(F.explode("ids").alias("term")).groupBy("term").count().collect():
        held_by[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in held_by.tolist()], np.int64)
    postings = sorted((ids[term], at) for at, name in enumerate(names) for term in wanted[name])
    of_term = np.array([i for _, i in postings], np.int64)
    first = np.searchsorted([t for t, _ in postings], np.arange(len(ids) + 1))
    table = docs.sparkSession.sparkContext.broadcast((weights, of_term, first))

    norm = F.expr(f"50 + cast(50 * n_terms as decimal(38, 0)) * {n_docs} div {n_terms}")
    ranked = bags.where("doc_id is not null and size(ids) > 0").select("doc_id", norm.alias("norm"), F.xxhash64("ids", "counts").alias("bag_hash"), "ids", "counts")
    # Of a class, only the first members can be among the best; equal hashes are verified on the bags themselves.
    classes = (first_n_per_key(ranked, BAG, [F.col("doc_id")], top).groupBy(*BAG)
               .agg(F.array_sort(F.collect_list(F.col("doc_id").cast("long"))).alias("members")))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, of_term, first = table.value
        best = _Best(len(names), top)
        step = max(1, SCORES // max(1, len(names)))
        for batch in batches:
            for at in range(0, len(batch), step):
                part = batch.slice(at, step)
                norms, bags, counts = part["norm"].to_numpy(), part["ids"], part["counts"].flatten().to_numpy().astype(np.int64)
                sizes, term = bags.value_lengths().to_numpy(), bags.flatten().to_numpy()
                row = np.repeat(np.arange(len(part)), sizes)
                earned = weights[term] * (1_000_000_000 * counts // (1000 * counts + 20 * norms[row]))
                fan = first[term + 1] - first[term]
                into = np.repeat(first[term] - (np.cumsum(fan) - fan), fan) + np.arange(fan.sum())
                pair = np.repeat(row, fan) * len(names) + of_term[into]
                # Sums stay far below 2**53, so adding them as doubles is exact.
                scores = np.bincount(pair, np.repeat(earned, fan), len(part) * len(names)).astype(np.int64)
                best.add(scores.reshape(len(part), -1), pa.array(part["members"].to_pylist(), pa.list_(pa.int64())))
        yield pa.record_batch([pa.array(best.item), pa.array(best.doc), pa.array(best.score)], ["item", "doc_id", "score"])

    found = first_n_per_key(classes.select("norm", "ids", "counts", "members").mapInArrow(score, "item long, doc_id long, score long"),
                            ["item"], [F.desc("score"), F.col("doc_id")], top)
    known = docs.sparkSession.createDataFrame(list(enumerate(names)), T.StructType([T.StructField("item", T.LongType()), T.StructField("item_id", id_type)]))
    return found.join(known, "item").select("item_id", F.col("rank").cast("int"), "doc_id", "score")


def best_documents(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", top: int = 50,
                   part_bytes: int = terms.PART_BYTES) -> DataFrame:
    """Ranks documents for each item of ``items`` (item_id, text): (item_id, rank, doc_id, score), at most ``top`` per item.

    Each term of an item, counted once, adds its weight times a share that grows with the term's count in the
    document and shrinks with the document's length. Only positive scores rank; equal ones by ascending id.
    Ids are whole numbers; documents without an id count in the statistics but are not ranked.
    Texts without terms count nowhere. Item rows that share an id form one item. A larger query set than ``part_bytes``
    is searched part by part.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    parts = terms.item_parts(items.select("item_id", "text"), part_bytes)
    return reduce(DataFrame.union, [_search(rows, part, items.schema["item_id"].dataType, top) for part in parts])
