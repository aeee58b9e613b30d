"""Near-duplicate line removal by an exact set-similarity join.

Lines are compared as sets of words. Two sets with Jaccard similarity t or more must share
a word among the first few of each, if all sets list their words in one order, rarest
first. Only lines that share such a word meet. Of these, a pair is ruled out if the sizes differ
too much, if too few words are left after the shared one, or if a parity bitmap of the
words shows too many differences. The rest is verified on the words themselves.

The first join only asks whether a line has any possible partner, the second at which words such partners
first meet, and the third, which alone needs the words themselves, whether a line has an earlier match. None
lists pairs, so a large family of similar lines stays cheap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.shared import stored

CLASSES = 262_144  # words are counted in this many classes by hash
LONG = 80  # lines of more different words need 128 bits to tell them apart, others 64
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _settled(df: DataFrame) -> DataFrame:
    """Stores ``df`` and has Spark remove the shuffle files of this one step at its end, not when memory runs low."""
    conf = df.sparkSession.conf
    before = conf.get(CLEAN_UP, "false")
    conf.set(CLEAN_UP, "true")
    try:
        return stored(df)
    finally:
        conf.set(CLEAN_UP, before)


def _split_lines(text: str) -> Column:
    """The lines of a text, with a space for every other blank. Few texts have any, and to look for one is far cheaper than to replace it."""
    spaced, found = F.col(text), F.lit(False)
    for blank in "\t\v\f\r":
        spaced, found = F.replace(spaced, F.lit(blank), F.lit(" ")), found | F.contains(F.col(text), F.lit(blank))
    return F.split(F.when(found, spaced).otherwise(F.col(text)), "\n")


def _words(line: str) -> Column:
    """All words, repeats included. A split at one fixed character needs no regular expression."""
    return F.array_remove(F.split(line, " "), "")


def _rarity(docs: DataFrame) -> Column:
    """An array that gives each class of words its frequency in all documents, as a power of two.

    Rare words share a class with few others, so the order is nearly that of the words' own counts.
    """
    words = docs.select(F.explode(_split_lines("text")).alias("line")).select(F.explode(F.split("line", " ")).alias("word")).where("word != ''")
    counts = words.groupBy(F.xxhash64("word").bitwiseAND(CLASSES - 1).alias("class")).count()
    level = dict(counts.select("class", F.floor(F.log2("count")).cast("int")).collect())
    return F.split(F.lit(",".join(str(min(level.get(i, 0), 31)) for i in range(CLASSES))), ",").cast("array<bigint>")


def _parity() -> tuple[Column, Column]:
    """Twice 64 bits, each the parity of the number of words that fall on it.

    In long lines, the two see different halves of the words; in others, the first sees all and the second none.
    """
    flipped = "bits ^ shiftleft(1L, int(r & 63))"
    every, even, odd = (F.expr(f"aggregate(ranks, 0L, (bits, r) -> {bits})")
                        for bits in (flipped, f"if((r & 64) = 0, {flipped}, bits)", f"if((r & 64) = 64, {flipped}, bits)"))
    long = F.size("ranks") > LONG
    return F.when(long, even).otherwise(every).alias("even"), F.when(long, odd).otherwise(F.lit(0).cast("long")).alias("odd")


def _may_match(similarity: float) -> Column:
    """Length, position and bitmap filters for the rows a and b that share a word."""
    both = F.col("a.size") + F.col("b.size")
    needed = both * (similarity / (1 + similarity)) - 1e-9
    left = F.least(F.col("a.size") - F.col("a.at"), F.col("b.size") - F.col("b.at"))
    even, odd = (F.col(f"a.{half}").bitwiseXOR(F.col(f"b.{half}")) for half in ("even", "odd"))
    # Both halves together are the parity of all words, which a long line and a shorter one have in common.
    differ = F.when((F.col("a.size") > LONG) == (F.col("b.size") > LONG), F.bit_count(even) + F.bit_count(odd)).otherwise(F.bit_count(even.bitwiseXOR(odd)))
    alike = F.least("a.size", "b.size") >= F.greatest("a.size", "b.size") * similarity - 1e-9
    return (F.col("a.key") == F.col("b.key")) & (F.col("a.words") != F.col("b.words")) & alike & (left >= needed) & (differ <= both - 2 * needed)


def similar_lines(docs: DataFrame, similarity: float, least_words: int) -> DataFrame:
    """Lines that match an earlier one: (doc_id, line_no). ``docs`` has (doc_id, text)."""
    rarity = _rarity(docs)
    # A word's rank is its frequency, then its hash.
    hashes = F.transform(_words("line"), lambda w: F.xxhash64(w))
    ranks = F.transform(hashes, lambda h: F.shiftleft(F.get(rarity, h.bitwiseAND(CLASSES - 1)), 58).bitwiseOR(F.shiftrightunsigned(h, 6)))
    lines = docs.select("doc_id", F.posexplode(_split_lines("text")).alias("line_no", "line"))
    lines = lines.select("doc_id", "line_no", F.sort_array(F.array_distinct(ranks)).alias("ranks"))
    prefix = (F.col("size") - F.ceil(F.col("size") * similarity - 1e-9) + 1).cast("int")
    # The words of a line are hashed and sorted once, so short lines are left out only after that; the places of the lines are needed again at the end.
    sets = _settled(lines.select("doc_id", "line_no", F.xxhash64("ranks").alias("words"), F.size("ranks").alias("size"), "ranks", *_parity())
                    .withColumn("prefix", F.transform(F.slice("ranks", 1, prefix), lambda r: F.shiftrightunsigned(r, 32).cast("int"))).drop("ranks")).where(F.col("size") >= least_words)
    # Lines with equal words are one set, which stands at its first place.
    place = F.struct("doc_id", "line_no")
    first = _settled(sets.groupBy("words")
                     .agg(F.min(place).alias("place"), F.count("*").alias("copies"), *(F.min(c).alias(c) for c in ("size", "prefix", "even", "odd"))))
    keyed = first.select("words", "size", "even", "odd", F.posexplode("prefix").alias("at", "key"))
    suspects = _settled(keyed.alias("a").join(keyed.alias("b"), _may_match(similarity), "left_semi").select("words").distinct())

    # A pair needs to meet only at the first word that both prefixes hold, so most sets are sent there once or twice.
    suspects = _settled(first.join(suspects, "words", "left_semi").drop("copies"))
    keyed = suspects.select("*", F.posexplode("prefix").alias("at", "key")).drop("place")
    met = F.arrays_overlap(F.slice("a.prefix", F.lit(1), F.col("a.at")), F.slice("b.prefix", F.lit(1), F.col("b.at")))
    meetings = (keyed.alias("a").join(keyed.alias("b"), _may_match(similarity) & ~met, "left_semi")
                .groupBy("words").agg(F.collect_list(F.struct("at", "key")).alias("meetings")))
    asked = _settled(suspects.drop("prefix").join(meetings, "words").groupBy("place.doc_id")
                     .agg(F.collect_list(F.struct("words", "place", "size", "even", "odd", "meetings")).alias("sets")))

    # A text is split before its sets become rows, not once for each. The small side is hashed, so that no texts are sorted.
    texts = (docs.join(asked.hint("shuffle_hash"), "doc_id").select(_split_lines("text").alias("lines"), "sets")
             .select("lines", F.explode("sets").alias("s")).select("s.*", F.element_at("lines", F.col("s.place.line_no") + 1).alias("line")))
    full = texts.select("words", "place", "size", "even", "odd", F.array_distinct(_words("line")).alias("set"), F.inline("meetings"))
    shared = F.size(F.array_intersect("a.set", "b.set"))
    verified = shared >= (F.col("a.size") + F.col("b.size")) * (similarity / (1 + similarity)) - 1e-9
    matched = (full.alias("a").join(full.alias("b"), _may_match(similarity) & (F.col("b.place") < F.col("a.place")) & verified, "left_semi")
               .select("words").distinct().withColumn("matched", F.lit(True)))
    judged = first.select("words", "place", "copies").join(matched, "words", "left").where("matched or copies > 1").select("words", "place", "matched")
    return (sets.select("doc_id", "line_no", "words").join(judged, "words").where(F.col("matched") | (place != F.col("place")))
            .select("doc_id", "line_no"))


def without_similar_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity: float = 0.8, least_words: int = 1) -> DataFrame:
    """Removes each line whose set of words has Jaccard similarity ``similarity`` or more with an earlier line's.

    Lines are ordered by document id and position; a line goes even if the earlier one goes too. Lines of
    fewer than ``least_words`` different words always stay, by default only blank ones. Returns (doc_id, n_lines, n_removed, text), one row
    per document. Null counts as empty. Ids should be unique: rows that share an id share their removals.
    Rows without an id stay whole and match nothing.
    """
    # The texts are joined by id here and in ``similar_lines``. Spark shuffles them once for both joins if the
    # two plans are equal, which an alias that changes no name would prevent.
    key = F.col(doc_id) if doc_id == "doc_id" else F.col(doc_id).alias("doc_id")
    rows = docs.select(key, F.coalesce(F.col(text), F.lit("")).alias("text"))
    known = rows.where("doc_id is not null")
    gone = similar_lines(known, similarity, least_words).groupBy("doc_id").agg(F.collect_set("line_no").alias("gone"))
    marked = known.join(gone.hint("shuffle_hash"), "doc_id", "left").unionByName(rows.where("doc_id is null"), allowMissingColumns=True)
    kept = F.filter("lines", lambda line, i: ~F.coalesce(F.array_contains("gone", i), F.lit(False)))
    return (marked.withColumn("lines", F.split("text", "\n"))
            .select("doc_id", F.size("lines").alias("n_lines"), (F.size("lines") - F.size(kept)).alias("n_removed"), F.array_join(kept, "\n").alias("text")))
