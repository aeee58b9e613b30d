"""Language identification by rank-order n-gram profiles.

A language profile lists the language's most frequent letter n-grams by rank. A text is
given the language whose profile is nearest by out-of-place distance: the summed
difference between each n-gram's rank in the text and in the profile, where an n-gram
that the profile lacks counts as a whole profile's length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.shared import slices, stored

UNKNOWN = "und"
PROFILE_SIZE = 300
PIECE_CHARS = 400_000  # characters whose n-grams are counted at once
_NOT_LETTERS = regex.compile(r"\P{L}+")
_SPACE = np.uint64(32)


def _count(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Counts the n-grams of one to three letters of each text: (text index, n-gram code, count).

    A code holds up to three 16-bit characters. Rarer characters, which need more bits, share the 6,400
    codes for private use, where no letter is. Words are padded with a blank on each side, and no n-gram
    reaches over a blank into the next word.
    """
    clean = [f" {_NOT_LETTERS.sub(' ', t.lower()).strip()} " for t in texts]
    c = np.frombuffer("".join(clean).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    c = np.where(c > 0xFFFF, 0xE000 + c % 6400, c)
    row = np.repeat(np.arange(len(clean), dtype=np.uint64), [len(t) for t in clean]) << np.uint64(48)
    blank = c == _SPACE
    one = (row | c)[~blank]
    two = (row[:-1] | c[:-1] << np.uint64(16) | c[1:])[~(blank[:-1] & blank[1:])]
    three = (row[:-2] | c[:-2] << np.uint64(32) | c[1:-1] << np.uint64(16) | c[2:])[~blank[1:-1]]
    keys = np.sort(np.concatenate([one, two, three]))
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.array([], int)
    counts = np.diff(np.append(first, len(keys)))
    return keys[first] >> np.uint64(48), keys[first] & np.uint64(0xFFFFFFFFFFFF), counts


def ngram_counts(texts: list[str]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Counts n-grams slice by slice: (first row, row within the slice, code, count).

    A text longer than a slice is counted in pieces, cut at any character, whose counts are added.
    """
    for part in slices([len(t) + 8 for t in texts], PIECE_CHARS):  # so that 16 bits number a slice's rows
        rows = texts[part]
        if len(rows) == 1 and len(rows[0]) > PIECE_CHARS:
            codes, counts = np.array([], np.uint64), np.array([], np.int64)
            for at in range(0, len(rows[0]), PIECE_CHARS):
                _, more, n = _count([rows[0][at:at + PIECE_CHARS]])
                codes, where = np.unique(np.concatenate([codes, more]), return_inverse=True)
                counts = np.bincount(where, np.concatenate([counts, n]), len(codes)).astype(np.int64)
            yield part.start, np.zeros(len(codes), np.uint64), codes, counts
        else:
            yield part.start, *_count(rows)


def learn_profiles(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
                   rows_per_language: int = 2000) -> dict[str, list[int]]:
    """Learns each language's profile from a fixed pseudo-random sample of its documents.

    ``rows_per_language`` bounds the sample. Rows without a language or text teach
    nothing. Only the profiles, of ``PROFILE_SIZE`` n-grams each, reach the driver.

    The chosen ids are stored first, so that Spark knows how few they are and need not shuffle the texts.
    """
    rows = docs.select(F.col(doc_id).alias("id"), F.col(lang).alias("lang"), F.col(text).alias("text"))
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    chosen = stored(rows.where("lang is not null and id is not null").select("id", "lang")
                    .withColumn("n", F.row_number().over(by_hash)).where(F.col("n") <= rows_per_language).select("id").distinct())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch["lang"].to_pylist(), object)
            for start, row, code, n in ngram_counts(batch["text"].to_pylist()):
                counted = pd.DataFrame({"lang": langs[start + row.astype(int)], "code": code.astype(np.int64), "n": n})
                yield pa.RecordBatch.from_pandas(counted.groupby(["lang", "code"], as_index=False).sum(), preserve_index=False)

    by_count = Window.partitionBy("lang").orderBy(F.desc("n"), "code")
    ranked = (rows.where("lang is not null and text is not null").join(chosen, "id", "left_semi").select("lang", "text")
              .mapInArrow(count, "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n"))
              .withColumn("rank", F.row_number().over(by_count)).where(F.col("rank") <= PROFILE_SIZE))
    profiles: dict[str, list[int]] = {}
    for r in ranked.orderBy("lang", "rank").collect():
        profiles.setdefault(r["lang"], []).append(r["code"])
    return profiles


def language_detector(profiles: dict[str, list[int]]) -> Callable[[Column], Column]:
    """A column function that gives a text's language and score as a struct (lang, score).

    The score is 1 for a text that ranks its n-grams as the profile does, and 0 for one that shares
    none with it. Equally near languages resolve to the first by name. A text that is null or has
    no letter, or any text when no profile was learned, is ``und`` with score 0.
    """
    names = sorted(profiles)
    known = np.unique(np.array([c for p in profiles.values() for c in p], np.uint64))
    ranks = np.full((len(known) + 1, len(names)), -1, np.int32)  # the last row is for n-grams that no profile has
    for k, name in enumerate(names):
        ranks[np.searchsorted(known, np.array(profiles[name], np.uint64)), k] = np.arange(len(profiles[name]))

    def nearest(texts: list[str]) -> Iterator[tuple[int, str, float]]:
        for start, row, code, n in ngram_counts(texts):
            order = np.lexsort((code, -n, row))
            row, code = row[order].astype(int), code[order]
            first = np.flatnonzero(np.diff(row, prepend=-1))
            rank = np.arange(len(row)) - np.repeat(first, np.diff(np.append(first, len(row))))
            top = rank < PROFILE_SIZE
            row, code, rank = row[top], code[top], rank[top]
            at = np.searchsorted(known, code)
            at[(at == len(known)) | (known[np.minimum(at, len(known) - 1)] != code)] = len(known)
            theirs = ranks[at]
            apart = np.where(theirs < 0, PROFILE_SIZE, np.abs(theirs - rank[:, None]))
            first = np.flatnonzero(np.diff(row, prepend=-1))
            if len(first):
                far = np.add.reduceat(apart, first, axis=0) / np.diff(np.append(first, len(row)))[:, None] / PROFILE_SIZE
                for i, k, d in zip(row[first], far.argmin(1), far.min(1), strict=True):
                    yield start + i, names[k], 1 - d

    @F.arrow_udf("lang string, score double")
    def detect(texts: pa.Array) -> pa.Array:
        langs, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        if names:
            for i, name, score in nearest([t or "" for t in texts.to_pylist()]):
                langs[i], scores[i] = name, score
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores)], ["lang", "score"])

    return detect
