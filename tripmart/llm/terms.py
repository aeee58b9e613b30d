"""Terms of texts, for the operators that look up benchmark or query items in a corpus.

A term is a run of letters, digits and non-ASCII characters, with A-Z in lower case. Texts are
read as UTF-8 bytes: every byte of a non-ASCII character is above 127, so a byte table
separates the terms, and no text is decoded.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat
from math import ceil

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

SLICE_BYTES = 4_000_000  # of a long text, split into terms at once
PART_BYTES = 8_000_000  # of item text that a worker holds at once

_TO_TERMS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def separated(text: bytes) -> bytes:
    """``text`` with A-Z in lower case and a blank in place of each byte that belongs to no term."""
    return text.translate(_TO_TERMS)


def term_ids(text: bytes | None, ids: dict[bytes, int]) -> np.ndarray:
    """The number that ``ids`` gives each term of ``text``, in order; -1 for terms it lacks."""
    data, at, found = separated(text or b""), 0, []
    while at < len(data):
        end = data.find(b" ", at + SLICE_BYTES)
        terms = data[at:len(data) if end < 0 else end].split()
        found.append(np.fromiter(map(ids.get, terms, repeat(-1)), np.int32, len(terms)))
        at = len(data) if end < 0 else end
    return np.concatenate(found) if found else np.array([], np.int32)


def item_parts(items: DataFrame, most_bytes: int) -> Iterator[list[Row]]:
    """Brings the rows of ``items`` (item_id, text) to the driver, in parts of about ``most_bytes`` of text.

    There is always a first part. Rows that share an id come together, and equal rows once.
    """
    items = items.where("text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, ceil(size / most_bytes))
    for part in range(parts):
        yield items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).collect()
