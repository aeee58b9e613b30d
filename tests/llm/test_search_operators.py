"""Benchmark passages, collocations and ranked search against plain-Python versions, on made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from tripmart.llm import decontamination, phrases, ranking, terms

SCHEMA = "doc_id long, text string, lang string, found string, ids int, n long"  # the last three clash with internal names
TERM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def _terms(text):
    return TERM.findall(_lower(text))


@pytest.fixture(scope="module")
def items():
    pick = random.Random(3)
    vocabulary = [f"w{i}" for i in range(60)] + ["é", "Ünder", "日本"]
    texts = [", ".join(pick.choices(vocabulary, k=pick.choice([12, 15, 30]))) for _ in range(12)]
    return [*enumerate(texts), (20, "W1 é, w2"), (21, "?!"), (22, None), (23, ""), (24, texts[3]), (None, "no id here at all")]


@pytest.fixture(scope="module")
def rows(items):
    pick = random.Random(4)
    vocabulary = [f"w{i}" for i in range(60)] + ["é", "Ünder", "日本", "other", "words"]
    made = []
    for i in range(80):
        text = "; ".join(pick.choices(vocabulary, k=pick.randint(1, 60)))
        if i % 4 == 0:  # holds a passage of an item, once cut short, once in other case and punctuation
            item = items[i % 12][1].replace(", ", "-").upper() if i % 8 else " ".join(items[i % 12][1].split(", ")[:9 + i % 3])
            text = f"{text}\n{item}. {text[:20]}"
        made.append((i, text, pick.choice(["en", "fr", None])))
    long = " ".join(pick.choices(vocabulary, k=4000))
    made += [(100 + i, made[5][1], "en") for i in range(70)] + [(200, None, "en"), (201, "", None), (202, "... \t", "en"), (203, long, "en"),
             (204, "w1 é w2", "en"), (205, "No\x00id here at ALL", "fr"), (7, "w1 w2", "en"), (None, made[2][1], "en")]
    return made


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*r, "f", 1, 2) for r in rows], SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id int, text string")


@pytest.fixture
def small_slices(monkeypatch):
    """Cuts texts, blocks and item sets everywhere; the constants reach the workers inside the pickled functions."""
    monkeypatch.setattr(terms, "SLICE_BYTES", 50)
    monkeypatch.setattr(decontamination, "BLOCK", 7)


def _covered(text, items, length=10):
    words, hit, names = _terms(text), set(), set()
    for name, item in items:
        run = _terms(item)
        size = min(length, len(run))
        windows = {tuple(run[i:i + size]) for i in range(len(run) - size + 1)} if size else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in windows:
                hit.update(range(i, i + size))
                names.add(name)
    return len(words), hit, sorted(str(n) for n in names if n is not None)


@pytest.mark.parametrize("part_bytes", [8_000_000, 200])
def test_benchmark_passages_equal_brute_force(docs, rows, benchmark, items, part_bytes):
    found = decontamination.find_benchmark(docs, benchmark, part_bytes=part_bytes).collect()
    key = lambda r: (r[0] is None, r)
    got = sorted(((r.doc_id, r.n_words, sorted(i for s in r.spans for i in range(s.first, s.end)), r["items"]) for r in found), key=key)
    want = [(r[0], *_covered(r[1], items)) for r in rows]
    assert got == sorted(((i, n, sorted(hit), names) for i, n, hit, names in want), key=key)
    assert sum(len(r[2]) > 0 for r in got) > 10


def test_scanning_in_small_slices_finds_the_same(rows, items, small_slices):
    from pyspark.sql import Row
    held = decontamination.Benchmark([Row(item_id=i, text=t) for i, t in items if t is not None], 10)
    for r, (n, spans, names) in zip(rows, held.scan([None if r[1] is None else r[1].encode() for r in rows]), strict=True):
        words, hit, want = _covered(r[1], items)
        assert (n, {i for a, b in spans for i in range(a, b)}, names) == (words, hit, want)


def test_passages_are_cut_out_or_their_documents_dropped(spark, benchmark, items):
    clean = "Before (é) that."
    docs = spark.createDataFrame([(1, f"{clean} {items[0][1]}! After."), (2, clean), (3, None)], "doc_id int, text string")
    cut = {r.doc_id: r.text for r in decontamination.without_benchmark(docs, benchmark).collect()}
    assert cut == {1: f"{clean} ! After.", 2: clean, 3: None}
    assert {r.doc_id for r in decontamination.without_benchmark(docs, benchmark, whole_documents=True).collect()} == {2, 3}


def _best(rows, items, top):
    bags = [(i, Counter(_terms(text))) for i, text, _ in rows]
    bags = [(i, bag, bag.total()) for i, bag in bags if bag]
    n, total = len(bags), sum(size for _, _, size in bags)
    held = Counter(term for _, bag, _ in bags for term in bag)
    out = []
    for name, item in items:
        scores = []
        for i, bag, size in bags:
            norm = 50 + 50 * size * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 20 * norm)) for t in set(_terms(item)) if bag[t])
            if score > 0 and i is not None:
                scores.append((-score, i))
        out += [(name, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:top], 1)]
    return out


@pytest.mark.parametrize("part_bytes,top", [(8_000_000, 50), (300, 3)])
def test_ranked_search_equals_brute_force(docs, rows, benchmark, items, part_bytes, top):
    got = [tuple(r) for r in ranking.best_documents(docs, benchmark, top=top, part_bytes=part_bytes).collect()]
    key = lambda r: (r[0] is None, r)
    assert sorted(got, key=key) == sorted(_best(rows, items, top), key=key)


def _collocations(rows, least, top):
    counts, words = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", _lower(text)):
            run = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(run)
            counts[lang or "und"].update(tuple(run[i:i + size]) for size in range(1, 6) for i in range(len(run) - size + 1))
    out = []
    for lang, found in counts.items():
        n, scored = words[lang], []
        often = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        for p, a in often.items():
            if any(b >= a and len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in often.items()):
                continue
            score, _, l, r = min((1000 * a * n // (found[p[:k]] * found[p[k:]]), k, found[p[:k]], found[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, rank, p.decode(), -a, l, r, n, -score) for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("least,top", [(2, 2000), (4, 20)])
def test_collocations_equal_brute_force(spark, least, top):
    pick = random.Random(6)
    made = []
    for i in range(60):
        words = pick.choices(["a", "b", "The", "cat", "sat", "é", "x y", "new york city", "as well as"], weights=[5, 4, 3, 3, 2, 1, 1, 2, 1], k=pick.randint(0, 30))
        made.append((i, "".join(w + pick.choice([" ", " ", " ", "\t", ", ", ".\n"]) for w in words), pick.choice(["en", "en", "fr", None])))
    made += [(100, None, "en"), (101, "", "fr"), (102, "...", "de"), (None, "in one text alone " * 9, "und")]
    docs = spark.createDataFrame([(*r, "f", 1, 2) for r in made], SCHEMA).repartition(3)
    assert sorted(tuple(r) for r in phrases.collocations(docs, least=least, top=top).collect()) == _collocations(made, least, top)


def test_blocks_hold_each_phrase_once(monkeypatch):
    texts = pa.array([b"one two three four five six seven, one two", b"", b"one two three " * 5])

    def counted():
        words, found = phrases._Words("en"), Counter()
        for ids, repeated in phrases._blocks(texts, words):
            for size in range(1, 6):
                found.update(tuple(ids[i:i + size]) for i in range(len(ids) - size + 1) if i + size > repeated and 0 not in ids[i:i + size])
        return found

    whole = counted()
    monkeypatch.setattr(phrases, "CHUNK_BYTES", 3)
    for size in (1, 10, 50):
        monkeypatch.setattr(phrases, "BLOCK_BYTES", size)
        assert counted() == whole


def test_empty_tables_give_empty_results(spark, benchmark):
    none = spark.createDataFrame([], SCHEMA)
    no_items = spark.createDataFrame([], "item_id int, text string")
    assert decontamination.find_benchmark(none, benchmark).count() == 0
    assert ranking.best_documents(none, benchmark).count() == 0
    assert phrases.collocations(none).count() == 0
    some = spark.createDataFrame([(1, "a b c")], "doc_id int, text string")
    assert [len(r.spans) for r in decontamination.find_benchmark(some, no_items).collect()] == [0]
    assert ranking.best_documents(some, no_items).count() == 0
