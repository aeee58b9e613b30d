"""The text operators applied to whole tables: each query reads a data folder and returns one digest row per input row."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm import bpe, decontamination, exact_dedup, language, lines, mixing, neighbours, passages, phrases, quality, ranking, repeats, simhash
from tripmart.llm.shared import held_out
from tripmart.sources.tables import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def vocabulary_path() -> str:
    """The default vocabulary, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; profiles come from the documents that are not held out."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    detect = language.language_detector(language.learn_profiles(docs.where(~held_out(F.col("doc_id")))))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), detect("text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text decoded from them."""
    encode, decode = bpe.encoder(vocabulary_path()), bpe.decoder(vocabulary_path())
    ids = _table(spark, data_dir, "documents").select("doc_id", encode("text").alias("ids"))
    return ids.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                      F.sha2(decode("ids"), 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """A quality score for every document, learned from the labelled documents that are not held out."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    labels = _table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    score = quality.quality_scorer(quality.learn_quality(docs, labels))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the copy that stays and the number of equal texts."""
    return exact_dedup.exact_groups(_table(spark, data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, its SimHash fingerprint and the group of near copies it belongs to."""
    found = simhash.near_duplicates(_table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of all sources takes of every document."""
    return mixing.mix(_table(spark, data_dir, "documents"))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur elsewhere too."""
    cut = repeats.without_repeats(_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one holds."""
    return passages.without_repeated_passages(_table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return neighbours.search(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def similar_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that nearly match an earlier line."""
    return lines.without_similar_lines(_table(spark, data_dir, "documents"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many of its words stand in passages of the benchmark, and of which items."""
    found = decontamination.find_benchmark(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["first"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.collocations(_table(spark, data_dir, "documents"))


def documents_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty documents that match each benchmark item best."""
    return ranking.best_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
