"""Builds a tokenized training mix from raw documents, stage by stage.

Each stage takes the documents that the one before kept and returns those it keeps, with
the same columns. ``run`` writes every stage's result to the cluster's shared folder, so a
lost executor costs only the stage at work. The last stage returns the token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm import bpe, exact_dedup, language, mixing, simhash
from tripmart.llm.queries import vocabulary_path
from tripmart.llm.shared import stored
from tripmart.sources.tables import table_path

# Text in a language the profiles know scores 0.35 or more, other text near 0.
LEAST_LANGUAGE_SCORE = 0.15


def _keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """Adds a stored key of its own to each row, since ids may be missing or repeated; also returns the key's name."""
    key = "row_key"
    while key in (c.lower() for c in docs.columns):
        key += "_"
    return stored(docs.withColumn(key, F.monotonically_increasing_id())), key


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents in one of the languages that the documents' own labels teach.

    A text that is null, empty or without a letter is in none and goes.
    """
    found = language.language_detector(language.learn_profiles(docs))("text")
    return docs.where(F.when(found["lang"] != language.UNKNOWN, found["score"]) >= LEAST_LANGUAGE_SCORE)


def one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one of each set of equal texts, the one with the largest id."""
    rows, key = _keyed(docs)
    groups = exact_dedup.exact_groups(rows.select(F.struct("doc_id", key).alias("place"), "text"), "place")
    return rows.join(groups.where("kept").select(f"doc_id.{key}"), key, "left_semi").drop(key)


def one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one of each group of near copies, the one with the smallest id."""
    rows, key = _keyed(docs)
    groups = simhash.near_duplicates(rows.select(key, "text"), key).select(F.col("doc_id").alias(key), "component_id")
    place = F.struct(F.col("doc_id").isNull(), "doc_id", key)
    kept = rows.select(key, "doc_id").join(groups, key).groupBy("component_id").agg(F.min(place).alias("place"))
    return rows.join(kept.select(f"place.{key}"), key, "left_semi").drop(key)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes each document as often as the source mix asks: never, once or twice.

    Different documents that share an id, or have none, are taken each by its own count. Rows
    with the same id, source and text are taken alike, as often as the most taken of them.
    """
    place = F.struct(docs["doc_id"], F.xxhash64(docs["source"], docs["text"]).alias("content"))
    turns = (mixing.mix(docs.select(place.alias("doc_id"), "source", "text")).where("taken > 0")
             .groupBy(F.col("doc_id").alias("taken_place")).agg(F.max(F.expr("int(taken div size)")).alias("turns"))
             .select("taken_place", F.explode(F.expr("sequence(1, turns)"))))
    return docs.join(turns, place == turns["taken_place"]).select(docs["*"])


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document, and whether they decode to its text again."""
    encode, decode = bpe.encoder(vocabulary_path()), bpe.decoder(vocabulary_path())
    return (docs.select("doc_id", "source", "lang", "text", encode("text").alias("token_ids"))
            .select("doc_id", "source", "lang", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids",
                    (decode("token_ids") == F.coalesce("text", F.lit(""))).alias("decodes")))


STAGES = [
    ("language identification", known_language),
    ("exact deduplication", one_exact_copy),
    ("near deduplication", one_near_copy),
    ("source mixing", mixed_sources),
    ("tokenization", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of ``sf_dir``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
