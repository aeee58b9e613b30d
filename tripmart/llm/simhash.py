"""Near-duplicate documents by SimHash fingerprints.

Similar texts share most word shingles and so most bits of their fingerprint. All pairs
of fingerprints within a few bits are found exactly: two fingerprints that differ in at
most r bits agree on at least one of r + 1 bands of bits, so fingerprints are compared
only within groups that share a band. Inside a group, sorted by the number of set bits,
tiles are compared by exclusive-or and bit counts, and tile pairs whose numbers of set
bits are further apart than r are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.components import connected_components
from tripmart.llm.shared import group_bits, in_paired_parts, stored

GROUP_ROWS = 1_000  # fingerprints compared with each other, on average
TILE_ROWS = 1_024
TASK_ROWS = 16_384  # larger groups are cut into parts of this size
HASHES = 200_000  # shingle hashes whose bits are counted at once


def fingerprint(text: str, shingle: int = 3) -> int:
    """The SimHash of a text's word shingles; 0 for a text without words.

    A to Z are lower-cased, words end at ASCII white space, and repeated shingles count
    again. A bit is set if it is set in more than half of the shingles' hashes.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)), strict=False)) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), HASHES):
        part = hashes[at:at + HASHES]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def _join(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merges the components of linked rows; ``label`` holds each row's lowest known member."""
    while len(a):
        x, y = label[a], label[b]
        apart = x != y
        a, b = a[apart], b[apart]
        np.minimum.at(label, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while not np.array_equal(label, label[label]):
            label = label[label]
    return label


def linked(prints: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """Links that connect all fingerprints within ``radius`` bits: at most one for each row, never all pairs."""
    ones = np.bitwise_count(prints).astype(np.int64)
    order = np.argsort(ones, kind="stable")
    prints, ones = prints[order], ones[order]
    label = np.arange(len(prints))
    for i in range(0, len(prints), TILE_ROWS):
        tile = prints[i:i + TILE_ROWS]
        for j in range(i, len(prints), TILE_ROWS):
            if ones[j] - ones[i + len(tile) - 1] > radius:
                break
            a, b = np.nonzero(np.bitwise_count(tile[:, None] ^ prints[None, j:j + TILE_ROWS]) <= radius)
            label = _join(label, (a + i)[a + i < b + j], (b + j)[a + i < b + j])
    return zip(order[label != np.arange(len(label))], order[label[label != np.arange(len(label))]], strict=True)


def near_links(nodes: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``radius`` bits. ``nodes`` has (node, fingerprint)."""
    bands = radius + 1
    width = 64 // bands
    bits = min(width, group_bits(nodes.count(), GROUP_ROWS))  # leading bits of each band that make a group
    keys = [F.struct(F.lit(k).alias("band"), F.shiftrightunsigned("fingerprint", 64 - k * width - bits).bitwiseAND((1 << bits) - 1).alias("value"))
            for k in range(bands)]
    keyed = nodes.select("node", "fingerprint", F.explode(F.array(*keys)).alias("key")).select("node", "fingerprint", "key.*")
    dealt = in_paired_parts(keyed, ["band", "value"], "fingerprint", TASK_ROWS)

    def compare(group: pa.Table) -> pa.Table:
        node = group["node"].to_numpy()
        links = list(linked(group["fingerprint"].to_numpy().view(np.uint64), radius))
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"a": node[a], "b": node[b]})

    return dealt.groupBy("band", "value", "low_part", "high_part").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3, radius: int = 3) -> DataFrame:
    """Groups near-duplicate documents: (doc_id, fingerprint, component_id), one row per document.

    Documents are linked if their fingerprints differ in at most ``radius`` bits;
    ``component_id`` is the smallest id that links lead to. Null and empty texts have
    fingerprint 0 and are linked like any other. A row without an id has no component.
    """
    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        prints = np.fromiter((fingerprint(t.as_py() or "", shingle) for t in texts), np.uint64, len(texts))
        return pa.array(prints.view(np.int64))

    prints = stored(docs.select(F.col(doc_id).alias("doc_id"), simhash(F.col(text)).alias("fingerprint")))
    nodes = stored(prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    components = connected_components(near_links(nodes, radius))
    named = stored(nodes.join(components, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id")))
    return (prints.join(named, "fingerprint", "left")
            .select("doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")))
