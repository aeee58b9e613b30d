"""A document quality classifier: boosted trees over statistics of the whole text."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.boosting import Trees, fit

SCORED_ROWS = 2000  # documents scored at once

_BYTES = np.zeros((256, 8))
for _kind, _members in enumerate([range(65, 91), range(97, 123), range(48, 58), [32], [10], b".,;:!?'\"()-", range(128, 256)]):
    _BYTES[list(_members), _kind] = 1
_BYTES[33:127, 7] = 1 - _BYTES[33:127, :7].sum(1)  # the other signs, such as | # $ %


def statistics(text: str) -> list[float]:
    """Length, character kinds, word shapes and repetition of ``text``."""
    data = text.encode()
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256) if data else np.zeros(256)
    size = max(len(data), 1)
    words = text.split()
    n = max(len(words), 1)
    seen = Counter(words)
    signs = counts[33:127] * (1 - _BYTES[33:127, :3].sum(1))
    lines = text.split("\n")
    return [
        np.log1p(len(data)), np.log1p(len(words)), *(counts @ _BYTES / size),
        sum(map(len, words)) / n,  # mean word length
        max(map(len, words), default=0),
        len(seen) / n, max(seen.values(), default=0) / n,  # distinct words, share of the most frequent one
        sum(map(str.isupper, words)) / n, sum(map(str.istitle, words)) / n,
        sum(not w[-1].isalnum() for w in words) / n, sum(not any(map(str.isalpha, w[:3])) for w in words) / n,
        sum(a == b for a, b in zip(words, words[1:], strict=False)) / n,
        signs.max() / size, signs.sum() / n,
        len(set(lines)) / len(lines), len(words) / len(lines), max(map(len, lines)) / size,
    ]


WIDTH = len(statistics(""))


def _stack(texts: list[str | None]) -> np.ndarray:
    return np.array([statistics(t or "") for t in texts], float).reshape(-1, WIDTH)


def learn_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality",
                  max_rows: int = 20_000) -> Trees:
    """Fits the classifier to labelled documents.

    ``max_rows`` bounds the fixed pseudo-random sample of labelled documents that it
    learns from; only their statistics reach the driver. Rows with a null id or label
    teach nothing, and of an id labelled twice the lowest label counts.
    """
    chosen = (labels.select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label")).where("id is not null and label in (0, 1)")
              .groupBy("id").agg(F.min("label").alias("label")).orderBy(F.xxhash64("id"), "id").limit(max_rows))

    @F.arrow_udf("array<double>")
    def measure(texts: pa.Array) -> pa.Array:
        return pa.array(list(_stack(texts.to_pylist())), pa.list_(pa.float64()))

    rows = (docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(chosen, "id")
            .select("id", "label", measure("text").alias("x")).orderBy("id").toPandas())
    return fit(np.array(rows["x"].tolist(), float).reshape(-1, WIDTH), rows["label"].to_numpy(float))


def quality_scorer(trees: Trees) -> Callable[[Column], Column]:
    """A column function that scores texts from 0 to 1 (higher: more likely of good quality); null counts as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [trees.score(_stack(texts[i:i + SCORED_ROWS].to_pylist())) for i in range(0, len(texts), SCORED_ROWS)]
        return pa.array(np.concatenate([np.empty(0), *parts]))

    return score
