"""The text operators against brute-force versions, on small made-up rows that include odd ones."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer as Reference

import corpus_pipeline
from tripmart.llm import bpe, components, exact_dedup, language, lines, mixing, neighbours, passages, quality, repeats, simhash
from tripmart.llm.queries import vocabulary_path

SCHEMA = "doc_id long, text string, lang string, source string, hash string, count int"  # the last two clash with internal names
WORDS = {"en": "the cat sat on that warm mat with its other friends".split(), "fr": "le chat est assis sur la chaise avec ses amis là".split()}


def _documents(spark):
    pick = random.Random(5)
    rows = []
    for i in range(60):
        lang = "en" if i % 3 else "fr"
        text = ".\n".join(" ".join(pick.choices(WORDS[lang], k=pick.randint(3, 40))) + str(pick.random())[:4] for _ in range(pick.randint(1, 5)))
        rows.append((i, text, lang, "hot" if i % 4 else f"s{i % 3}"))
    long = " ".join(pick.choices(WORDS["en"], k=20_000))
    passage = " ".join(f"w{i}" for i in range(70)) + "."
    rows += [(100, rows[1][1], "en", None), (101, rows[1][1], "en", "hot"), (102, None, None, None), (103, "", "en", "hot"), (104, " \n\t", None, "s1"),
             (105, long, "en", "hot"), (106, long[:-1] + "x", "en", "hot"), (107, "12 !?", "en", "s1"), (108, f"One. {passage} Two é.", "en", "s1"),
             (109, f"Three 😀. {passage} Four.", "en", "s2"), (110, "ab" * 400, "en", "s2"), (None, rows[2][1], "en", "hot"), (112, "x\x00y<|endoftext|>", "en", "hot")]
    return spark.createDataFrame([(*r, "h", 1) for r in rows], SCHEMA)


@pytest.fixture(scope="module")
def docs(spark):
    return _documents(spark).cache()


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def _by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], SCHEMA)
    for operator in (exact_dedup.exact_groups, simhash.near_duplicates, mixing.mix, passages.without_repeated_passages,
                     repeats.without_repeats, lines.without_similar_lines):
        assert operator(none).count() == 0
    assert language.learn_profiles(none) == {}
    assert neighbours.search(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)).count() == 0


def test_language_of_unseen_texts(docs):
    detect = language.language_detector(language.learn_profiles(docs.where("doc_id % 2 = 0")))
    found = _by_id(docs.select("doc_id", "lang", detect("text").alias("found")))
    assert all(found[i].found.lang == found[i].lang for i in range(1, 60, 2))
    assert all(found[i].found.lang == "und" and found[i].found.score == 0 for i in (102, 103, 104, 107))
    assert detect is not None and 0 <= min(r.found.score for r in found.values()) <= max(r.found.score for r in found.values()) <= 1


def test_only_letters_tell_a_language(spark):
    detect = language.language_detector({"en": [ord("a")], "zh": [ord("\u4e00")]})
    texts = ["\u00b2", "\u00bd 12", "\u2167", "_", "a", "\U00020020", "\U00020020\U00020021 \u4e00"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = _by_id(rows.select("doc_id", detect("text").alias("found")))
    assert [found[i].found.lang != "und" for i in range(len(texts))] == [False] * 4 + [True] * 3


def test_counting_texts_in_slices_changes_nothing(texts, monkeypatch):
    def counts():
        return sorted((start + int(i), int(c), int(n)) for start, *found in language.ngram_counts(short) for i, c, n in zip(*found, strict=True))

    short = [t for t in texts.values() if len(t) < 1500]
    whole = counts()
    monkeypatch.setattr(language, "PIECE_CHARS", 1600)
    assert counts() == whole and whole


def test_tokens_equal_the_library_and_decode(docs, texts):
    encode, decode = bpe.encoder(vocabulary_path()), bpe.decoder(vocabulary_path())
    library = Reference.from_file(vocabulary_path())
    for r in docs.select("doc_id", encode("text").alias("ids")).withColumn("back", decode("ids")).collect():
        ids = library.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == ids
        assert r.back == texts[r.doc_id]


def test_tokens_of_random_text_equal_the_library():
    with open(vocabulary_path(), encoding="utf-8") as f:
        mine = bpe.Tokenizer(f.read())
    library, pick = Reference.from_file(vocabulary_path()), random.Random(1)
    for alphabet in ("aab ", " \n\t\x0b\x1c\x85  x", "the in'sdlv", "éèñ日本한🎉", "=-_*.#", "0123²Ⅷ"):
        for _ in range(300):
            text = "".join(pick.choices(alphabet, k=pick.randint(0, 60)))
            assert np.frombuffer(mine.encode(text), np.uint32).tolist() == library.encode(text, add_special_tokens=False).ids


def test_each_different_word_is_encoded_once(monkeypatch):
    with open(vocabulary_path(), encoding="utf-8") as f:
        mine = bpe.Tokenizer(f.read())
    library, pick, merged = Reference.from_file(vocabulary_path()), random.Random(2), []
    monkeypatch.setattr(mine, "merge_words", lambda words, merge=mine.merge_words: merged.extend(words) or merge(words))
    words = ["the", "cat.", "l'été", "x" * 90, "日本", "\n", "", "a\u3000", "é\xa0", "<|endoftext|>", "12"]
    texts = ["", *(" ".join(pick.choices(words, k=pick.randint(0, 30))) for _ in range(500)), ""]
    found = mine.encode_all(pa.array(["left out", *texts])[1:]).to_pylist()
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert len(merged) == len(set(merged)) and b" cat." not in merged and merged.count(b" cat\xff.") == 1


def test_repeated_bytes(docs, texts):
    rows = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    seen = Counter(b[i:i + 200] for _, b in rows for i in range(len(b) - 199))
    found = _by_id(repeats.without_repeats(docs))
    for i, b in rows:
        gone = np.zeros(len(b), bool)
        for at in range(len(b) - 199):
            if seen[b[at:at + 200]] > 1:
                gone[at:at + 200] = True
        if i is not None:
            assert found[i].kept == bytes(np.frombuffer(b, np.uint8)[~gone])
            assert (found[i].n_bytes, found[i].n_removed, found[i].n_spans) == (len(b), gone.sum(), (np.diff(gone.astype(int), prepend=0) == 1).sum())


def test_bytes_shared_with_a_row_without_id_go(spark):
    shared = " ".join(f"w{i}" for i in range(70))
    rows = [(None, "q" * 150), (None, f"one {shared} two"), (1, f"Three: {shared}. Four")]
    found = _by_id(repeats.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")))
    assert found[1].kept == b"Three:. Four"


def test_quality_of_held_out_texts(spark):
    pick = random.Random(2)
    rows = [(i, " ".join(w.upper() + "!!" if i % 3 == 0 else w for w in pick.choices(WORDS["en"], k=40)), int(i % 3 > 0)) for i in range(300)]
    docs = spark.createDataFrame([*[r[:2] for r in rows], (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i < 200] + [(1, None)], "doc_id long, quality int")
    found = _by_id(docs.select("doc_id", quality.quality_scorer(quality.learn_quality(docs, labels))("text").alias("score")))
    assert all((found[i].score > 0.5) == bool(q) for i, _, q in rows)
    assert all(0 <= found[i].score <= 1 for i in (900, 901))
    unlearned = quality.quality_scorer(quality.learn_quality(docs, labels.where("false")))
    assert {r[0] for r in docs.select(unlearned("text")).collect()} == {0.5}


def test_exact_groups(docs):
    groups = defaultdict(list)
    for r in docs.collect():
        groups[r.text or ""].append(r.doc_id)
    found = exact_dedup.exact_groups(docs).collect()
    assert len(found) == docs.count()
    want = {i: (max((j for j in g if j is not None), default=None), len(g)) for g in groups.values() for i in g}
    assert all((r.keep_id, r.group_size) == want[r.doc_id] and r.kept == (r.doc_id == r.keep_id) for r in found)


def test_one_copy_stays_whatever_its_id(spark):
    same, other = "the cat sat on the mat", "le chien dort dans le jardin"
    rows = [(1, same), (1, same), (None, same), (2, same), (2, other), (3, other), (None, "x y z"), (None, "x y z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    exact = corpus_pipeline.one_exact_copy(spark, docs, "").collect()
    assert sorted(map(tuple, exact), key=str) == sorted([(2, same), (3, other), (None, "x y z")], key=str)
    near = corpus_pipeline.one_near_copy(spark, docs, "").collect()
    assert sorted(map(tuple, near), key=str) == sorted([(1, same), (2, other), (None, "x y z")], key=str)


def test_stages_leave_a_column_named_like_their_key_alone(spark):
    docs = spark.createDataFrame([(1, "a b c", "k1"), (2, "d e f", "k2")], "doc_id long, text string, Row_Key string")
    for stage in (corpus_pipeline.one_exact_copy, corpus_pipeline.one_near_copy):
        found = stage(spark, docs, "")
        assert found.columns == docs.columns and sorted(map(tuple, found.collect())) == sorted(map(tuple, docs.collect()))


@pytest.mark.parametrize("shared_id", [1, None])
def test_documents_that_share_an_id_are_mixed_one_by_one(spark, shared_id):
    docs = spark.createDataFrame([(shared_id, f"w{i} " * 10, "s") for i in range(40)], "doc_id long, text string, source string")
    times = Counter(r.text for r in corpus_pipeline.mixed_sources(spark, docs, "").collect())
    assert abs(times.total() - 60) <= 1 and set(times.values()) <= {1, 2}


def _simhash(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text).encode().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(docs, texts):
    prints = {i: _simhash(t) for i, t in texts.items()}
    group = {i: i for i in prints if i is not None}
    for _ in group:
        for a in group:
            for b in group:
                if (prints[a] ^ prints[b]).bit_count() <= 3 and group[b] < group[a]:
                    group[a] = group[b]
        if all(group[a] == group[group[a]] for a in group):
            break
    found = simhash.near_duplicates(docs).collect()
    assert all(r.fingerprint % 2 ** 64 == prints[r.doc_id] and r.component_id == group.get(r.doc_id) for r in found)


def test_links_connect_all_near_fingerprints():
    base = np.random.default_rng(3).integers(0, 2 ** 64, 40, np.uint64)
    prints = np.unique(np.concatenate([base ^ np.uint64(0), *(base ^ np.uint64(1 << k) for k in range(0, 60, 2))]))
    label = np.arange(len(prints))
    for a, b in simhash.linked(prints, 3):
        label[label == label[a]] = label[b]
    assert len(np.unique(label)) == 40


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 140)] + [(200, 200)]
    found = {r.node: r.component for r in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(51)} | {i: 100 for i in range(100, 140)}


def test_mix_meets_its_targets(docs, texts):
    found = mixing.mix(docs).collect()
    assert len(found) == docs.count()
    assert all(r.taken in (0, r.size, 2 * r.size) and r.size == len((texts[r.doc_id]).encode().split()) for r in found)
    total, largest = sum(r.size for r in found), max(r.size for r in found)
    targets = {(r.source_size, r.target) for r in found}
    assert sum(t for _, t in targets) == pytest.approx(1.5 * total) and all(t <= 2 * s for s, t in targets)
    assert abs(sum(r.taken for r in found) - 1.5 * total) <= largest
    assert sorted(map(str, found)) == sorted(map(str, mixing.mix(docs.repartition(7)).collect()))


def test_sources_get_their_weights(docs):
    source = {r.doc_id: r.source for r in docs.collect()}
    found = mixing.mix(docs).collect()
    size, taken = Counter(), Counter()
    for r in found:
        size[source[r.doc_id]] += r.size
        taken[source[r.doc_id]] += r.taken
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(sorted(size, key=lambda s: (s is None, s or "")))}
    full = set()
    while True:  # what full sources cannot take is shared out again
        rest = 1.5 * size.total() - sum(2 * size[s] for s in full)
        share = {s: rest * weight[s] / sum(w for t, w in weight.items() if t not in full) for s in size if s not in full}
        over = {s for s in share if share[s] > 2 * size[s]}
        if not over:
            break
        full |= over
    target = {s: share.get(s, 2 * size[s]) for s in size}
    assert all(r.target == pytest.approx(target[source[r.doc_id]]) and r.source_size == size[source[r.doc_id]] for r in found)
    assert all(abs(taken[s] - target[s]) <= max(r.size for r in found if source[r.doc_id] == s) for s in size)


def test_later_passages_go(docs, texts):
    found = _by_id(passages.without_repeated_passages(docs))
    assert found[108].n_removed == 0 and "w69." not in found[109].text and "Four." in found[109].text
    assert found[1].text == texts[1] and found[102].text == "" and found[None].text == texts[None]
    assert all("".join(passages.sentences(t)) == t for t in texts.values())


def test_passages_are_found_at_any_offset(spark):
    # Made-up words without any sentence end, after openings of different lengths.
    passage = " ".join(f"p{i}" for i in range(50))
    rows = [(i, " ".join([*(f"a{i}x{j}" for j in range(i)), passage, *(f"z{i}x{j}" for j in range(30 - i))])) for i in range(30)]
    found = _by_id(passages.without_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")))
    assert found[0].n_removed == 0 and all(found[i].words_removed >= 25 for i in range(1, 30))


def test_closing_sentences_of_a_passage_go(spark):
    # Made-up sentences of 10, 10, 10 and 4 words.
    passage = " ".join(" ".join(f"{s}{i}" for i in range(n)) + "." for s, n in (("a", 10), ("b", 10), ("c", 10), ("d", 4)))
    docs = spark.createDataFrame([(1, f"{passage} One."), (2, f"Two. {passage} Three.")], "doc_id long, text string")
    found = _by_id(passages.without_repeated_passages(docs))
    assert found[1].n_removed == 0 and found[2].text == "Two. Three."


def test_sentence_runs_cover_all_long_runs():
    pick = random.Random(6)
    for _ in range(300):
        sizes = [pick.randint(1, 13) for _ in range(pick.randint(1, 12))]
        runs = [r[1:] for r in passages.sentence_runs([" ".join(["w"] * n) for n in sizes], 2, 25)]
        assert len(runs) == len(set(runs)) and all(b - a >= 2 and sum(sizes[a:b]) >= 25 for a, b in runs)
        for a in range(len(sizes)):
            for b in range(a + 2, len(sizes) + 1):
                if sum(sizes[a:b]) >= 25:
                    assert {i for x, y in runs if a <= x and y <= b for i in range(x, y)} == set(range(a, b))


def test_similar_lines(docs):
    earlier, gone = [], Counter()
    for r in sorted((r for r in docs.collect() if r.doc_id is not None), key=lambda r: r.doc_id):
        for line in (r.text or "").split("\n"):
            words = set(line.split())
            if words:
                gone[r.doc_id] += any(5 * len(words & e) >= 4 * len(words | e) for e in earlier)
                earlier.append(words)
    found = lines.without_similar_lines(docs).collect()
    assert len(found) == docs.count() and sum(gone.values()) > 0
    assert all(r.n_removed == gone[r.doc_id] for r in found)


def test_short_lines_count_too(spark):
    docs = spark.createDataFrame([(1, "All rights reserved.\n\na b c d e\nMenu"), (2, "All rights reserved.\n\na b c d\nMenu\na b c")], "doc_id long, text string")
    found = _by_id(lines.without_similar_lines(docs))
    assert found[1].n_removed == 0 and found[2].text == "\na b c"


def test_similar_lines_with_odd_blanks_and_many_words(spark):
    """Pairs on both sides of the length from which lines are told apart by more bits, and words parted by any blank."""
    pick, texts = random.Random(9), []
    for size in (70, 79, 80, 81, 84, 95, 130):
        line = [f"w{pick.randrange(10**6)}" for _ in range(size)]
        for keep, more in ((size, 0), (size, size // 4), (size, size // 4 + 1), (size - size // 9, size // 9), (size - size // 9 - 1, size // 9 + 1)):
            near = line[:keep] + [f"n{pick.randrange(10**6)}" for _ in range(more)]
            texts.append("".join(w + pick.choice([" ", "  ", "\t", "\v", "\f", "\r"]) for w in pick.sample(near, len(near))))
    sets = [set(t.split()) for t in texts]
    expected = [int(any(5 * len(s & e) >= 4 * len(s | e) for e in sets[:i])) for i, s in enumerate(sets)]
    found = _by_id(lines.without_similar_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [found[i].n_removed for i in range(len(texts))] == expected and 0 < sum(expected) < len(texts)


def test_similar_lines_sort_no_texts(spark, tmp_path):
    spark.createDataFrame([(1, "a b c d e\nf g"), (2, "a b c d\nh i")], "doc_id long, text string").write.parquet(f"{tmp_path}/docs")
    found = lines.without_similar_lines(spark.read.parquet(f"{tmp_path}/docs"))
    assert _by_id(found)[2].text == "h i"
    assert "ShuffledHashJoin [doc_id" in found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]


def test_similar_lines_shuffle_the_texts_once(spark, tmp_path):
    spark.createDataFrame([(1, "a b c d e\nf g"), (2, "a b c d\nh i")], "doc_id long, text string").write.parquet(f"{tmp_path}/docs")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = lines.without_similar_lines(spark.read.parquet(f"{tmp_path}/docs"))
        assert _by_id(found)[2].text == "h i"
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert re.search(r"ReusedExchange \[doc_id#\w+, text#\w+\]", plan)


def test_neighbours_recall(spark):
    vectors = np.random.default_rng(4).normal(size=(600, 32))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(700, None), (701, [0.0] * 32), (702, [float("nan")] * 32), (703, [None, *[1.0] * 31]), (704, [1.0]), (None, rows[0][1]), rows[5]]
    found = neighbours.search(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 600, 50):
        near = unit @ unit[q]
        near[q] = -2
        mine = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == q)
        assert [r for r, _, _ in mine] == [1, 2, 3, 4, 5] and all(s == pytest.approx(near[v]) for _, v, s in mine)
        hits += len({v for _, v, _ in mine} & set(np.argsort(-near)[:5].tolist()))
    assert hits >= 0.9 * 60


def test_whole_table_queries_agree_with_their_operators(spark):
    from tripmart.llm import queries
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    kept = queries.exact_copies(spark, folder).where("kept").count()
    assert kept == spark.read.parquet(f"{folder}/documents.parquet").select(F.coalesce("text", F.lit(""))).distinct().count()
