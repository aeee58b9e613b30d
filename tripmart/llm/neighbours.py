"""Approximate nearest neighbours by multi-index hashing.

Vectors become binary codes: they are rotated so that their signs keep as much of the
angle between them as possible, and each coordinate gives one bit. A code is split into
bytes, and each byte position has an index from its value to the rows that hold it. If two
codes differ in at most r bits, then some byte differs in at most its share of r, so looking up all such values of each
byte retrieves every code within r bits. What is retrieved is ranked by the original vectors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.shared import stored

BASE_ROWS = 16_384  # indexed vectors in a task
QUERY_ROWS = 8_192  # queries in a task
_APART = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8))


def learn_rotation(sample: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Learns the projection whose signs lose least: principal axes, then alternately fitted signs and rotation."""
    _, _, axes = np.linalg.svd(sample, full_matrices=False)
    width = axes.shape[0] // 8 * 8 or axes.shape[0]
    flat = sample @ axes[:width].T
    turn = np.linalg.qr(np.random.default_rng(0).normal(size=(width, width)))[0]
    for _ in range(rounds):
        u, _, v = np.linalg.svd(np.where(flat @ turn >= 0, 1.0, -1.0).T @ flat)
        turn = (u @ v).T
    return axes[:width].T @ turn


def encode(vectors: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    """One row of code bytes for each vector."""
    return np.packbits(vectors @ rotation >= 0, axis=1)


def learn_radius(sample: np.ndarray, rotation: np.ndarray, k: int, recall: float) -> int:
    """The number of bits within which the sample's own ``k`` nearest neighbours lie, for a share of ``recall``."""
    codes, some = encode(sample, rotation), np.arange(0, len(sample), max(1, len(sample) // 500))
    near = sample[some] @ sample.T
    near[np.arange(len(some)), some] = -np.inf
    best = np.argsort(-near, axis=1)[:, :k]
    return int(np.ceil(np.quantile(np.bitwise_count(codes[some][:, None] ^ codes[best]).sum(2), recall)))


class MultiIndex:
    """For each byte position, the rows of a code table by byte value."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.rows = [np.argsort(c, kind="stable") for c in codes.T]
        self.starts = [np.searchsorted(c[r], np.arange(257)) for c, r in zip(codes.T, self.rows, strict=True)]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """All rows whose code differs from ``code`` in at most ``radius`` bits."""
        share, more = divmod(radius, len(code))
        found = np.zeros(len(self.codes), bool)
        for k, (value, rows, start) in enumerate(zip(code, self.rows, self.starts, strict=True)):
            for near in np.flatnonzero(_APART[value] <= share - (k > more)):  # the shares add up to radius - bytes + 1 at least
                found[rows[start[near]:start[near + 1]]] = True
        at = np.flatnonzero(found)
        return at[np.bitwise_count(self.codes[at] ^ code).sum(1) <= radius]


def nearest(base_ids: np.ndarray, base: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, rotation: np.ndarray,
            radius: int, k: int) -> list[tuple[int, int, float]]:
    """The ``k`` best (query row, base row, cosine) of each query; the radius grows until ``k`` are found."""
    index, codes = MultiIndex(encode(base, rotation)), encode(queries, rotation)
    lengths, out = np.linalg.norm(base, axis=1), []
    for q, (own, vector, code) in enumerate(zip(query_ids, queries, codes, strict=True)):
        reach, bits = radius, 8 * len(code)
        while True:
            at = index.within(code, reach)
            at = at[base_ids[at] != own]
            if len(at) >= k or reach >= bits:
                break
            reach = min(bits, reach + len(code))
        score = base[at] @ vector / (lengths[at] * np.linalg.norm(vector))
        best = np.lexsort((base_ids[at], -score))[:k]
        out += [(q, int(b), float(x)) for b, x in zip(at[best], score[best], strict=True)]
    return out


def search(vectors: DataFrame, is_query: Column, vec_id: str = "vec_id", embedding: str = "embedding", k: int = 5,
           sample_rows: int = 10_000, recall: float = 0.97) -> DataFrame:
    """The ``k`` nearest rows found for each query row by cosine: (query_id, rank, vec_id, score).

    ``is_query`` says which rows of ``vectors`` are queries; all rows but those with the query's own id are
    candidates. Ties go to the smaller id. Rows take no part if their id or vector is null, the vector is
    zero, holds a null or a non-finite number, or has another length than most. Rows repeated in full
    count once. The rotation and the search radius are learned from a fixed pseudo-random sample of at
    most ``sample_rows`` rows; every row is indexed.
    """
    vector = F.col(embedding).cast("array<double>")
    sound = ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = vectors.select(F.col(vec_id).alias("vec_id"), vector.alias("v"), is_query.alias("asks")).where(sound & F.col("vec_id").isNotNull()).distinct()
    common = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = stored(rows.where(F.size("v") == (common["n"] if common else 0)))
    schema = f"query_id {dict(rows.dtypes)['vec_id']}, vec_id {dict(rows.dtypes)['vec_id']}, score double"
    sample = np.array([r["v"] for r in rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).select("v").collect()])
    if not len(sample):
        return rows.sparkSession.createDataFrame([], schema).selectExpr("query_id", "1 as rank", "vec_id", "score")
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    rotation = learn_rotation(sample)
    radius = learn_radius(sample, rotation, k, recall)

    # Each block of queries meets each block of indexed rows in a task of its own.
    queries = rows.where("asks")
    bases, asked = (max(1, -(-d.count() // most)) for d, most in ((rows, BASE_ROWS), (queries, QUERY_ROWS)))
    own = F.xxhash64("vec_id")
    base = rows.select("vec_id", "v", F.lit(False).alias("asks"), F.pmod(own, F.lit(bases)).alias("base"), F.explode(F.sequence(F.lit(0), F.lit(asked - 1))).alias("block"))
    query = queries.select("vec_id", "v", F.lit(True).alias("asks"), F.explode(F.sequence(F.lit(0), F.lit(bases - 1))).alias("base"), F.pmod(own, F.lit(asked)).alias("block"))

    def compare(group: pa.Table) -> pa.Table:
        ids, asks = group["vec_id"].to_numpy(), group["asks"].to_numpy()
        v = np.array(group["v"].combine_chunks().flatten()).reshape(len(ids), -1)
        found = nearest(ids[~asks], v[~asks], ids[asks], v[asks], rotation, radius, k) if asks.any() and not asks.all() else []
        q, b, score = np.array(found, float).reshape(-1, 3).T
        return pa.table({"query_id": ids[asks][q.astype(int)], "vec_id": ids[~asks][b.astype(int)], "score": score})

    found = base.withColumn("base", F.col("base").cast("int")).unionByName(query.withColumn("block", F.col("block").cast("int"))).groupBy("base", "block").applyInArrow(compare, schema)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
