"""Byte-level BPE encoding and decoding, exact and in linear time.

BPE merges the adjacent tokens of the earliest merge rule until none applies. Texts are
cut into words, and the different words of many texts are merged side by side: each step
makes the next merge of every short word at once.

The tokens of long words are found without merging: a token sequence is the BPE encoding of its text
exactly if every two neighbours are *compatible*, that is, if no merge across their
border would have come before the merges that built them. The encoder therefore goes
left to right, takes the longest token that matches (found for all positions at once by
an Aho-Corasick automaton), falls back to shorter ones while the pair is incompatible,
and steps back when none fits. Positions found to be dead ends are never tried again.

Decoding slices all token bytes out of one long byte array by an offset table.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from functools import lru_cache
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmart.llm.shared import slices

# The split pattern of byte-level BPE: contractions, words, numbers, other signs, white space.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
KEPT_PAIRS = 200_000  # pair checks that a worker remembers: 20 MB at most
BORDER = b"\xff"  # parts the pieces of a word; no UTF-8 text holds this byte
MERGED_BYTES = 64  # longer words are encoded one by one
MERGED_WORDS = 4096  # words merged side by side
SORTED_WORDS = 65_536  # words sorted by length together
SLICE_BYTES = 8_000_000  # bytes of texts encoded together
NO_RANK = np.iinfo(np.int32).max
SPACES = np.array([c < 128 and chr(c).isspace() for c in range(256)])  # by byte
# White space outside ASCII, as the number that its UTF-8 bytes form.
WIDE_SPACES = [int.from_bytes(chr(c).encode()) for c in range(128, 0x10000) if chr(c).isspace()]
DECODE_TOKENS = 1_000_000  # tokens decoded at once


def byte_of_char() -> dict[str, int]:
    """The byte that each character of the vocabulary file stands for.

    Printable Latin-1 characters stand for their own code; the other bytes, in order,
    are written as the characters from U+0100 on.
    """
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def cut_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Cuts texts before each blank that follows another character than white space.

    The split pattern never joins white space to a character before it, so no piece is cut.
    Returns the words of all texts in a row, each with the white space before it, and
    the number of the first word of each text, with that of all words at the end.
    """
    texts = pa.concat_arrays([texts])  # a slice has an offset of its own
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, np.int32)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int32)
    letters = np.frombuffer(data or b"", np.uint8)[:ends[-1]]
    blanks = np.flatnonzero(letters == ord(" "))
    last = letters[np.maximum(blanks - 1, 0)]
    white = SPACES[last]
    wide = np.flatnonzero(last > 127)
    last, second, third = (letters[np.maximum(blanks[wide] - i, 0)].astype(np.int32) for i in (1, 2, 3))
    two = second << 8 | last
    white[wide] = np.isin(two, WIDE_SPACES) | np.isin(third << 16 | two, WIDE_SPACES)
    starts = np.zeros(len(letters) + 1, bool)
    starts[blanks[~white]] = True
    starts[ends] = True  # of texts, and the end of the last
    starts[:ends[0]] = False
    starts = np.flatnonzero(starts).astype(np.int32)
    words = pa.Array.from_buffers(pa.string(), len(starts) - 1, [None, pa.py_buffer(starts), data or pa.py_buffer(b"")])
    return words, np.searchsorted(starts, ends)


class Tokenizer:
    """A byte-level BPE vocabulary, read from the JSON text of a ``tokenizers`` file."""

    def __init__(self, file_text: str):
        spec = json.loads(file_text)
        model, pre = spec["model"], spec["pre_tokenizer"] or {}
        added = spec["added_tokens"]
        if (model["type"] != "BPE" or spec["normalizer"] or pre.get("type") != "ByteLevel" or pre.get("add_prefix_space")
                or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added)):
            raise ValueError("only plain byte-level BPE vocabularies are supported")
        byte = byte_of_char()
        ids = {bytes(map(byte.__getitem__, t)).decode("latin-1"): i for t, i in model["vocab"].items()}
        special = {t["content"]: t["id"] for t in added}
        self.special = special
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None

        self.text = [""] * (max([*ids.values(), *special.values()]) + 1)
        for t, i in ids.items():
            self.text[i] = t
        self.size = [len(t) for t in self.text]
        blobs = [t.encode("latin-1") for t in self.text]
        for t, i in special.items():
            blobs[i] = t.encode()
        self.offsets = np.concatenate([[0], np.cumsum([len(b) for b in blobs])])
        self.blob = np.frombuffer(b"".join(blobs), np.uint8)

        self.merge_rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}  # of a merged token: left, right, rank
        for rank, (a, b) in enumerate(m if isinstance(m, list) else m.split(" ") for m in model["merges"]):
            left, right = (ids[bytes(map(byte.__getitem__, x)).decode("latin-1")] for x in (a, b))
            self.merge_rank[left, right] = rank
            self.parts.setdefault(ids[self.text[left] + self.text[right]], (left, right, rank))
        pairs = np.array([left * len(self.text) + right for left, right in self.merge_rank] + [-1], np.int64)
        order = np.argsort(pairs)
        self.merge_pairs = pairs[order]
        self.merge_ranks = np.array([*self.merge_rank.values(), NO_RANK], np.int32)[order]
        self.merge_result = np.zeros(len(model["merges"]), np.int32)
        for (left, right), rank in self.merge_rank.items():
            self.merge_result[rank] = ids[self.text[left] + self.text[right]]
        self.byte_ids = np.array([ids.get(chr(b), -1) for b in range(255)] + [-1], np.int32)
        self.byte_ranks = self._ranks(*np.broadcast_arrays(self.byte_ids[:, None], self.byte_ids))
        self.automaton = ahocorasick.Automaton()
        for t, i in ids.items():
            self.automaton.add_word(t, i)
        self.automaton.make_automaton()
        self.shorter = [next((ids[t[:n]] for n in range(len(t) - 1, 0, -1) if t[:n] in ids), None) for t in self.text]
        self.pairs: dict[int, bool] = {}  # by left * number of tokens + right

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The tokens that stood at one edge of ``token`` while it was built, each with the rank of the merge that ended it."""
        found, until = [(token, inf)], inf
        while token in self.parts:
            until, token = self.parts[token][2], self.parts[token][side]
            found.append((token, until))
        return found

    def compatible(self, left: int, right: int) -> bool:
        """Whether BPE leaves the border between two neighbouring tokens alone.

        Of equal merges the leftmost comes first, hence one strict comparison.
        """
        pair = left * len(self.text) + right
        known = self.pairs.get(pair)
        if known is None:
            if len(self.pairs) >= KEPT_PAIRS:
                self.pairs.clear()
            known = self.pairs[pair] = not any(
                (rank := self.merge_rank.get((a, b))) is not None and rank < a_until and rank <= b_until
                for a, a_until in self._edge(left, 1) for b, b_until in self._edge(right, 0))
        return known

    def encode_piece(self, piece: str) -> list[int]:
        """Encodes one piece of text, given as one Latin-1 character for each byte."""
        size, pairs, total, n = self.size, self.pairs, len(piece), len(self.text)
        tokens = [token for _, token in self.automaton.iter_long(piece)]  # mostly, the longest matches in a row already fit
        known, last = pairs.get, tokens[0] if tokens else 0
        for token in tokens[1:]:
            if not known(last * n + token) and not self.compatible(last, token):
                break
            last = token
        else:
            return tokens
        longest = [0] * (total + 1)
        for end, token in self.automaton.iter(piece):  # later, longer matches replace shorter ones
            longest[end + 1 - size[token]] = token
        dead, at, last, token, tokens = set(), 0, None, longest[0], []
        while at < total:
            end = at + size[token]
            if end not in dead:
                fits = last is None or pairs.get(last * n + token)
                if fits is None:
                    fits = self.compatible(last, token)
                if fits:
                    tokens.append(token)
                    at, last, token = end, token, longest[end]
                    continue
            token = self.shorter[token]
            if token is None:
                dead.add(at)
                token = tokens.pop()
                at -= size[token]
                last = tokens[-1] if tokens else None
        return tokens

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of the merge of each two neighbours, or ``NO_RANK``; a token of -1 stands for none."""
        pairs = np.where((left < 0) | (right < 0), -1, left.astype(np.int64) * len(self.text) + right)
        at = np.minimum(np.searchsorted(self.merge_pairs, pairs), len(self.merge_pairs) - 1)
        return np.where(self.merge_pairs[at] == pairs, self.merge_ranks[at], NO_RANK)

    def merge_words(self, words: Sequence[bytes]) -> list[bytes]:
        """Encodes words by merging; each step makes the next merge of every word, the leftmost of equal ones.

        Every row holds one word, its pieces parted by ``BORDER``. A merged token stands in the
        place of its first byte, and ``before`` and ``after`` lead to the neighbours that are left.
        """
        width = max(map(len, words)) + 1  # the last place of a row stays empty
        letters = np.frombuffer(b"".join([w.ljust(width, BORDER) for w in words]), np.uint8).reshape(len(words), width)
        places = np.arange(width)
        tokens = self.byte_ids[letters]
        ranks = np.full(tokens.shape, NO_RANK, np.int32)
        ranks[:, :-1] = self.byte_ranks[letters[:, :-1], letters[:, 1:]]
        before, after = (np.tile(np.clip(places + step, -1, width - 1), (len(words), 1)) for step in (-1, 1))
        rows = np.arange(len(words))
        while True:
            at = ranks[rows].argmin(1)
            rank = ranks[rows, at]
            rows, at, rank = (x[rank < NO_RANK] for x in (rows, at, rank))
            if not len(rows):
                break
            merged, gone = self.merge_result[rank], after[rows, at]
            following, previous = after[rows, gone], before[rows, at]
            tokens[rows, at], tokens[rows, gone], ranks[rows, gone] = merged, -1, NO_RANK
            after[rows, at], before[rows, following] = following, at
            ranks[rows, at] = self._ranks(merged, tokens[rows, following])
            inner = previous >= 0
            r, p = rows[inner], previous[inner]
            ranks[r, p] = self._ranks(tokens[r, p], merged[inner])
        left = tokens >= 0
        ids, ends = tokens[left].astype("<u4").tobytes(), (4 * np.cumsum(left.sum(1))).tolist()
        return [ids[a:b] for a, b in zip([0, *ends], ends, strict=False)]

    def _encode_words(self, words: Sequence[str]) -> list[bytes]:
        """Encodes different words, each with the white space before it."""
        pieces = [word.encode() if word[1:].isalpha() and (word[0] == " " or word[0].isalpha())
                  else BORDER.join([piece.encode() for piece in SPLIT.findall(word)]) for word in words]
        found = [b""] * len(words)
        order = sorted(range(len(words)), key=list(map(len, pieces)).__getitem__)  # words of like length share a table
        while order and len(pieces[order[-1]]) > MERGED_BYTES:
            i = order.pop()
            found[i] = np.array([t for piece in pieces[i].split(BORDER) for t in self.encode_piece(piece.decode("latin-1"))], "<u4").tobytes()
        for start in range(0, len(order), MERGED_WORDS):
            some = order[start:start + MERGED_WORDS]
            for i, ids in zip(some, self.merge_words([pieces[i] for i in some]), strict=True):
                found[i] = ids
        return found

    def _encode_plain(self, texts: pa.Array) -> pa.Array:
        """Encodes texts in which special tokens count as plain text; each different word is encoded once."""
        words, first = cut_words(texts)
        distinct = words.dictionary_encode()
        parts = (distinct.dictionary[i:i + SORTED_WORDS].to_pylist() for i in range(0, len(distinct.dictionary), SORTED_WORDS))
        ids = pa.concat_arrays([pa.array([], pa.binary()), *(pa.array(self._encode_words(part), pa.binary()) for part in parts)]).take(distinct.indices)
        # The ids of all words stand in a row, so those of a text are one stretch of them.
        _, ends, data = ids.buffers()
        ends = np.frombuffer(ends, np.int32)[first] if len(ids) else np.zeros(len(first), np.int32)
        return pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(ends), data or pa.py_buffer(b"")])

    def encode_all(self, texts: pa.Array) -> pa.Array:
        """The token ids of each text, as little-endian unsigned 32-bit integers; special tokens written out in it count as such."""
        if not any(pc.any(pc.match_substring(texts, t)).as_py() for t in self.special):
            return self._encode_plain(texts)
        parts = [self.special_split.split(text) for text in texts.to_pylist()]
        plain = iter(self._encode_plain(pa.array(["" if p in self.special else p for text in parts for p in text], pa.string())).to_pylist())
        special = {t: np.array([i], "<u4").tobytes() for t, i in self.special.items()}
        return pa.array([b"".join([special.get(p, ids) for p, ids in zip(text, plain)]) for text in parts], pa.binary())

    def encode(self, text: str) -> bytes:
        """The token ids of one text."""
        return self.encode_all(pa.array([text], pa.string()))[0].as_py()

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of ``ids``, gathered from the byte array."""
        start = self.offsets[ids]
        size = self.offsets[ids + 1] - start
        into = np.cumsum(size) - size
        return self.blob[np.repeat(start - into, size) + np.arange(size.sum())].tobytes()

    def decode_text(self, ids: np.ndarray) -> str:
        """The text of ``ids``; long texts are gathered in parts to bound memory."""
        parts = [self.decode(ids[i:i + DECODE_TOKENS].astype(np.int64)) for i in range(0, len(ids), DECODE_TOKENS)]
        return b"".join(parts).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _tokenizer(file_text: str) -> Tokenizer:
    return Tokenizer(file_text)


def _read(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def encoder(vocabulary: str) -> Callable[[Column], Column]:
    """A column function that encodes text to token ids, packed as little-endian unsigned 32-bit integers.

    ``vocabulary`` is the path of a ``tokenizers`` JSON file, read by the driver. Null
    and empty texts give no tokens (an empty binary value).
    """
    file_text = _read(vocabulary)

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        tokenizer, texts = _tokenizer(file_text), pc.fill_null(texts, "")
        parts = slices(pc.binary_length(texts).to_pylist(), SLICE_BYTES)
        return pa.concat_arrays([pa.array([], pa.binary()), *(tokenizer.encode_all(texts[part]) for part in parts)])

    return encode


def decoder(vocabulary: str) -> Callable[[Column], Column]:
    """A column function that turns packed token ids back into text.

    Bytes that are not UTF-8, which only ids not made from text give, become U+FFFD.
    Null gives an empty text.
    """
    file_text = _read(vocabulary)

    @F.arrow_udf("string")
    def decode(packed: pa.Array) -> pa.Array:
        tokenizer = _tokenizer(file_text)
        return pa.array((tokenizer.decode_text(np.frombuffer(p.as_py() or b"", "<u4")) for p in packed), pa.string(), size=len(packed))

    return decode
