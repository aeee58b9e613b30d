"""Phrase mining: which words stand together more often than chance.

Frequent phrases are found as in Toivonen's method. A sample proposes phrases that may be
frequent. One pass over all texts then counts them exactly, together with their *negative
border*: the phrases that were not proposed though both their parts without the last and
without the first word were. If a border phrase proves frequent, phrases that hold it may have gone uncounted, so
another pass counts those, until no pass turns up anything new. The sample thus decides how many
passes it takes, never the result.

The proposed phrases are held as a bit table of fixed size, whatever their number. Phrases that
share a bit are counted without need, and their counts are exact too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.shared import slices, stored
from tripmart.operators import first_n_per_key

LONGEST = 5  # words in a phrase
BLOCK_BYTES = 3_000_000  # text whose phrases are counted at once
CHUNK_BYTES = 100_000  # text split into words at once; its words stay in the processor's cache
SLOTS = 1 << 20  # 64-bit parts of the table of proposed phrases
SAMPLED = 8  # one in so many pieces of text is in the sample
BORDER = b"\xff"  # stands between pieces; no UTF-8 text holds this byte
UNKNOWN = "und"

_TO_PIECES = bytes(0xFF if b in b".,;:!?\n\x0b\x0c\r" else 32 if b == 9 else b + 32 if 65 <= b <= 90 else b for b in range(256))
_FACTOR = 0x9E3779B97F4A7C15


def _seed(lang: str) -> int:
    return xxhash.xxh64_intdigest(lang.encode())


class _Words(dict):
    """Numbers the words of one language as they come up, and hashes them; 0 is the border."""

    def __init__(self, lang: str):
        super().__init__({BORDER: 0})
        self.seed, self.hashes = _seed(lang), [0]

    def __missing__(self, word: bytes) -> int:
        self.hashes.append(xxhash.xxh64_intdigest(word, self.seed))
        self[word] = len(self)
        return self[word]


def _blocks(texts: pa.Array, words: _Words) -> Iterator[tuple[np.ndarray, int]]:
    """The words of ``texts`` by number, block by block, with borders between pieces: (numbers, how many the block before had too).

    A text may fill several blocks, each of which then repeats the last words of the one before.
    """
    for part in slices(pc.binary_length(texts).to_pylist(), BLOCK_BYTES):
        data = b"\n".join([*texts[part].to_pylist(), b""]).translate(_TO_PIECES).replace(BORDER, b" \xff ")
        at, ids, size, repeated = 0, [], 0, 0
        while at < len(data):
            end = data.find(b" ", at + CHUNK_BYTES)
            end = len(data) if end < 0 else end
            chunk = data[at:end].split()
            ids.append(np.fromiter(map(words.__getitem__, chunk), np.int64, len(chunk)))
            size += end - at
            at = end
            if size >= BLOCK_BYTES or at == len(data):
                block = np.concatenate(ids)
                yield block, repeated
                ids, size, repeated = [block[1 - LONGEST:]], 0, min(len(block), LONGEST - 1)


def _countable(ids: np.ndarray, hashes: np.ndarray, table: np.ndarray) -> Iterator[np.ndarray]:
    """For 2, 3, ... words, marks where phrases start whose two shorter parts are both in ``table``."""
    countable, phrase = ids > 0, hashes
    for size in range(2, LONGEST + 1):
        bit = phrase * np.uint64(_FACTOR) >> np.uint64(38)
        listed = countable & (table[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)
        countable = listed[:-1] & listed[1:]
        phrase = phrase[:-1] * np.uint64(_FACTOR) + hashes[size - 1:]
        yield countable, phrase


def _equal_phrases(ids: np.ndarray, start: np.ndarray, size: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Groups the phrases of ``size`` words at ``start``: (a start of each different phrase, its number of occurrences)."""
    group, groups = pd.factorize(hashes)
    one = np.empty(len(groups), np.int64)
    one[group] = start  # any of the group's places
    if all(np.array_equal(ids[start + j], ids[one + j][group]) for j in range(size)):
        return one, np.bincount(group)
    _, first, n = np.unique(ids[start[:, None] + np.arange(size)], axis=0, return_index=True, return_counts=True)  # two phrases share a hash
    return start[first], n


def _sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keeps one in ``SAMPLED`` pieces of the texts, drawn by a fixed seed, so that a repeated task draws the same."""
    draw = np.random.default_rng(0)
    for batch in batches:
        kept = []
        for text in batch["text"].cast(pa.binary()).to_pylist():
            pieces = text.translate(_TO_PIECES).split(BORDER)
            kept.append(b"\n".join(pieces[i] for i in np.flatnonzero(draw.random(len(pieces)) < 1 / SAMPLED)))
        yield pa.record_batch([batch["lang"], pa.array(kept, pa.binary())], ["lang", "text"])


def _count(texts: DataFrame, table: np.ndarray, before: np.ndarray | None) -> DataFrame:
    """Counts phrases of ``texts`` (lang, text) whose shorter parts are in ``table``: (lang, phrase, n), a few rows per phrase.

    Leaves out phrases that a pass with the table ``before`` has counted. The first pass also counts all
    single words, and their sum as the empty phrase.
    """
    held = texts.sparkSession.sparkContext.broadcast((table, before))

    def counted(lang: str, known: _Words, ids: np.ndarray, repeated: int) -> Iterator[pa.RecordBatch]:
        hashes = np.array(known.hashes, np.uint64)[ids]
        names = pa.array(list(known), pa.binary())
        table, before = held.value
        found = []
        if before is None:
            n = np.bincount(ids[repeated:], minlength=len(names))
            n[0] = 0
            found.append((names.filter(pa.array(n > 0)), n[n > 0]))
            found.append((pa.array([b""]), n.sum(keepdims=True)))
            old = iter([])
        else:
            old = _countable(ids, hashes, before)
        for size, (countable, phrase) in enumerate(_countable(ids, hashes, table), 2):
            done, _ = next(old, (False, None))
            start = np.flatnonzero(countable & ~np.asarray(done))
            start = start[start + size > repeated]
            if len(start):
                at, n = _equal_phrases(ids, start, size, phrase[start])
                found.append((pc.binary_join_element_wise(*(names.take(pa.array(ids[at + j])) for j in range(size)), b" "), n))
        for phrases, n in found:
            yield pa.record_batch([pa.repeat(lang, len(n)), phrases, pa.array(n)], ["lang", "phrase", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch["lang"]).to_pylist():
                rows = batch["text"].filter(pc.equal(batch["lang"], lang))
                words = _Words(lang)
                for ids, repeated in _blocks(rows.cast(pa.binary()), words):
                    yield from counted(lang, words, ids, repeated)
                del rows, words, ids
                pa.default_memory_pool().release_unused()

    return texts.select("lang", "text").mapInArrow(count, "lang string, phrase binary, n long")


def _listed(phrases: DataFrame) -> np.ndarray:
    """The bit table that lists ``phrases`` (lang, phrase), and the longer repetitions of those that repeat one word."""
    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for lang, phrase in zip(batch["lang"].to_pylist(), batch["phrase"].to_pylist(), strict=True):
                hashes, value = [xxhash.xxh64_intdigest(word, _seed(lang)) for word in phrase.split(b" ")], 0
                # A word that often follows itself may do so many times over, in few texts that the sample missed.
                more = [hashes[0]] * (LONGEST - 1 - len(hashes)) if len(set(hashes)) == 1 else []
                for size, word in enumerate([*hashes, *more], 1):
                    value = (value * _FACTOR + word) % 2**64
                    if size >= len(hashes):
                        found.append(value * _FACTOR % 2**64 >> 38)
            bit = np.array(found, np.uint64)
            yield pa.record_batch([pa.array((bit >> np.uint64(6)).astype(np.int32)), pa.array((np.uint64(1) << (bit & np.uint64(63))).view(np.int64))], ["slot", "bits"])

    table = np.zeros(SLOTS, np.uint64)
    slots = phrases.select("lang", "phrase").mapInArrow(bits, "slot int, bits long").groupBy("slot").agg(F.bit_or("bits").alias("bits")).toArrow()
    table[slots["slot"].to_numpy()] = slots["bits"].to_numpy().view(np.uint64)
    return table


def _frequent(texts: DataFrame, least: int, table: np.ndarray) -> tuple[DataFrame, np.ndarray]:
    """All phrases that occur ``least`` times or more, as (lang, phrase, n), and the table that lists them.

    ``table`` lists the phrases proposed so far. The number of words of each language comes as its empty phrase.
    """
    found, before = None, None
    while True:
        # The counts of a block are sums already. Adding them only behind the shuffle spares each map task a large table of phrases.
        sums = _count(texts, table, before).repartition("lang", "phrase").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
        counts = stored(sums.where(F.col("n") >= F.when(F.length("phrase") > 0, least).otherwise(0)))
        found = counts if found is None else found.union(counts)
        grown = table | _listed(counts.where(f"length(phrase) > 0 and size(split(cast(phrase as string), ' ')) < {LONGEST}"))
        if np.array_equal(grown, table):
            return found, table
        table, before = grown, table


def frequent_phrases(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 100) -> DataFrame:
    """Every phrase of one to five words that occurs ``least`` times or more in a language: (lang, phrase, n), exact.

    Words are runs of characters other than blanks and tabs, with A-Z in lower case; phrases do not reach over
    punctuation marks or line ends. The number of all words of a language is given as its
    empty phrase. Null texts have no words; a null language is ``und``.
    """
    texts = docs.select(F.coalesce(F.col(lang), F.lit(UNKNOWN)).alias("lang"), F.col(text).alias("text")).where("text is not null")
    sample = stored(texts.mapInArrow(_sampled, "lang string, text binary"))
    expected = least / SAMPLED
    _, proposed = _frequent(sample, max(1, round(expected - 3 * expected ** 0.5)), np.zeros(SLOTS, np.uint64))
    return _frequent(texts, least, proposed)[0]


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 100, top: int = 2000) -> DataFrame:
    """The phrases of two to five words whose words belong together most: (lang, rank, phrase, a, l, r, n, score).

    A phrase that occurs ``a`` times, ``least`` or more, is cut where its parts, found ``l`` and ``r`` times, explain it best;
    the score ``1000 * a * n / (l * r)`` tells how much more often it occurs than its parts would by chance
    among the ``n`` words of the language. A phrase that never occurs outside a longer one is left out.
    Equal scores rank by count, then by the phrase's bytes. At most ``top`` phrases per language.
    """
    counts = stored(frequent_phrases(docs, text, lang, least).select("lang", F.col("phrase").cast("string").alias("phrase"), "n"))
    words = counts.where("phrase = ''").select("lang", F.col("n").alias("words"))
    cuts = (counts.withColumn("size", F.size(F.split("phrase", " "))).where("size > 1").withColumnRenamed("n", "a")
            .withColumn("cut", F.explode(F.expr("sequence(1, size - 1)"))).withColumn("left", F.expr("substring_index(phrase, ' ', cut)"))
            .withColumn("right", F.expr("substring(phrase, length(left) + 2)")))
    parts = counts.where("phrase != ''")
    scored = (cuts.join(parts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
              .join(parts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"]).join(words, "lang")
              .withColumn("score", F.expr("cast(1000 * a as decimal(38, 0)) * words div (cast(l as decimal(38, 0)) * r)"))
              .groupBy("lang", "phrase", "a", "words").agg(F.min(F.struct("score", "cut", "l", "r")).alias("worst")))
    # If a longer phrase explains this one wholly, so does one that is longer by a single word.
    longer = (cuts.where("cut = size - 1").select("lang", F.col("left").alias("phrase"), "a")
              .union(cuts.where("cut = 1").select("lang", F.col("right").alias("phrase"), "a"))
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    kept = (scored.join(longer, ["lang", "phrase"], "left").where("longer is null or longer < a")
            .select("lang", "phrase", "a", "worst.l", "worst.r", F.col("words").alias("n"), "worst.score", F.pmod(F.xxhash64("phrase"), F.lit(32)).alias("part")))
    order = [F.desc("score"), F.desc("a"), F.col("phrase")]
    # Most phrases may be of one language, so its parts are ranked before the whole.
    leading = first_n_per_key(kept, ["lang", "part"], order, top).drop("rank")
    return first_n_per_key(leading, ["lang"], order, top).select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
