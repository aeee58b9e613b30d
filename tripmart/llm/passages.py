"""Removal of repeated passages by sliding runs of sentences.

Every run of several consecutive sentences is hashed and looked up in the whole corpus.
Sentences covered by a run that occurred before are removed; the first occurrence stays.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.shared import slices, stored

BATCH_BYTES = 4_000_000  # text whose runs are handed on at once
WINDOW = 13  # words; sentences of this length or more are cut into parts of at most this length
# Words that end no sentence and no line, then one more word with the white space after it.
_SENTENCE = re.compile(r"(?:\A\s+)?(?:\S++(?<![.!?])[^\S\n]++(?=\S))*+\S++\s*+")
_WORD = re.compile(r"(?:\A\s+)?\S++\s*+")


def _parts(sentence: str) -> Iterator[str]:
    """Cuts a long sentence after the word with the lowest hash in each window of ``WINDOW`` words.

    The places depend on the words around them only, so a passage is cut alike wherever it begins.
    """
    ranks = list(map(xxhash.xxh3_64_intdigest, sentence.split()))
    if len(ranks) < WINDOW:
        yield sentence
        return
    words = _WORD.findall(sentence)
    start, end, lowest = 0, WINDOW, min(ranks[:WINDOW])
    while True:
        cut = end - ranks[start:end][::-1].index(lowest)
        yield "".join(words[start:cut])
        # The next place is the first word that ranks as low, or else the lowest in the window after this place.
        start, end = cut, cut + WINDOW
        after = ranks[start:end]
        low = min(after, default=lowest + 1)
        if low <= lowest:
            end = start + next(i for i, r in enumerate(after) if r <= lowest) + 1
            low = ranks[end - 1]
        elif len(after) < WINDOW:
            break
        lowest = low
    if start < len(words):
        yield "".join(words[start:])


def sentences(text: str) -> list[str]:
    """Cuts ``text`` after sentence ends and line ends, and within long sentences; the parts joined give the text again."""
    found = _SENTENCE.findall(text) or ([text] if text else [])
    return [part for s in found for part in (_parts(s) if len(s) >= 2 * WINDOW - 1 else (s,))]


def sentence_runs(parts: list[str], least_sentences: int, least_words: int) -> Iterator[tuple[bytes, int, int]]:
    """The shortest long-enough run from each sentence, and the one up to each: (hash, first sentence, sentence after the last).

    Together, those inside a longer run cover all of it.
    """
    words = [p.split() for p in parts]
    text = [" ".join(w) for w in words]
    first = size = 0
    for end, last in enumerate(words, 1):
        size += len(last)
        begun = first
        while size >= max(1, least_words) and end >= first + least_sentences:
            size -= len(words[first])
            first += 1
        # Without a new start, the run from the latest one is the shortest that ends here.
        for start in range(begun if first > begun else max(0, first - 1), first):
            yield xxhash.xxh3_128_digest(" ".join(text[start:end])), start, end


def without_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least_sentences: int = 2,
                              least_words: int = 25) -> DataFrame:
    """Removes sentences that repeat an earlier passage.

    A passage is a run of at least ``least_sentences`` sentences and ``least_words`` words; white
    space does not matter. Occurrences are ordered by document id and position. Returns
    (doc_id, n_sentences, n_removed, words_removed, text), one row per document. Null counts as
    empty. Ids should be unique: rows that share an id share their removals. Rows without an id
    stay whole and are no earlier occurrence.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    id_type = dict(rows.dtypes)["doc_id"]

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(pc.binary_length(batch["text"]).fill_null(0).to_pylist(), BATCH_BYTES):
                rows = batch.slice(part.start, part.stop - part.start)
                found = [list(sentence_runs(sentences(t or ""), least_sentences, least_words)) for t in rows["text"].to_pylist()]
                hashes, first, end = zip(*chain.from_iterable(found), strict=True) if any(found) else ((), (), ())
                halves = np.frombuffer(b"".join(hashes), np.int64).reshape(-1, 2)
                docs_of_runs = rows["doc_id"].take(pa.array(np.repeat(np.arange(len(found)), [len(f) for f in found])))
                yield pa.record_batch({"name": halves[:, 0].copy(), "rest": halves[:, 1].copy(), "doc_id": docs_of_runs,
                                       "first": pa.array(first, pa.int32()), "end": pa.array(end, pa.int32())})

    runs = stored(rows.where("doc_id is not null").mapInArrow(hashed, f"name long, rest long, doc_id {id_type}, first int, end int"))
    # Most runs occur once. Counting half of each hash drops them before places are compared.
    common = runs.groupBy("name").count().where("count > 1").select("name")
    repeated = stored(runs.join(common, "name", "left_semi"))
    earliest = repeated.groupBy("name", "rest").agg(F.min(F.struct("doc_id", "first")).alias("earliest"))
    later = (repeated.join(earliest, ["name", "rest"]).where(F.struct("doc_id", "first") != F.col("earliest"))
             .groupBy("doc_id").agg(F.collect_list("first").alias("firsts"), F.collect_list("end").alias("ends")))

    @F.arrow_udf("n_sentences int, n_removed int, words_removed long, text string")
    def cut(texts: pa.Array, firsts: pa.Array, ends: pa.Array) -> pa.Array:
        out = []
        for t, first, end in zip(texts, firsts, ends, strict=True):
            parts = sentences(t.as_py() or "")
            gone = set()
            if first.is_valid:
                for a, b in zip(first.as_py(), end.as_py(), strict=True):
                    gone.update(range(a, min(b, len(parts))))
            out.append({"n_sentences": len(parts), "n_removed": len(gone), "words_removed": sum(len(parts[i].split()) for i in gone),
                        "text": "".join(p for i, p in enumerate(parts) if i not in gone)})
        return pa.array(out, pa.struct([("n_sentences", pa.int32()), ("n_removed", pa.int32()), ("words_removed", pa.int64()), ("text", pa.string())]))

    return rows.join(later, "doc_id", "left").select("doc_id", cut("text", "firsts", "ends").alias("cut")).select("doc_id", "cut.*")
