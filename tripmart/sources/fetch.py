"""Fetching web responses in parallel and landing them as tables.

The HTTP client itself is injected: ``fetch`` is any picklable callable that performs
one request and returns ``(status, body)``. Spark only schedules the calls, a bounded
number per task, with the partition count bounding concurrency against the source.

Fetches are side effects: a task retry or a recomputation repeats them. So the result
of a fetch must be written once (``land``) and every later step must read the landed
table, never the fetching plan. The landed rows carry the request keys, the status,
the raw body and the fetch time, which is all the downstream jobs need to judge retries,
failures and ends of walks for themselves.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.sources.flights import walk_pages

Fetch = Callable[..., tuple[int, str]]

_RESPONSE_FIELDS = [
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
]


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def _call(fetch: Fetch, attempts: int, *args) -> tuple[int | None, str | None, dt.datetime]:
    """Calls ``fetch`` until it answers with status 200, at most ``attempts`` times.

    Returns the last answer; an exception counts as a failed attempt with no status
    and its message as the body.
    """
    status, body = None, None
    for _ in range(max(1, attempts)):
        try:
            status, body = fetch(*args)
        except Exception as exc:
            status, body = None, f"{type(exc).__name__}: {exc}"
        if status == 200:
            break
    return status, body, _now()


def fetch_rows(requests: DataFrame, fetch: Fetch, keys: Sequence[str], partitions: int,
               attempts: int = 1) -> DataFrame:
    """One request per row of ``requests``: the row's ``keys`` plus (status, body, fetched_at).

    ``fetch`` is called with the key values in ``keys`` order. ``partitions`` tasks run
    at once at most, which bounds the concurrency seen by the source.
    """
    key_fields = [requests.schema[k] for k in keys]
    schema = T.StructType(key_fields + _RESPONSE_FIELDS)
    names = list(keys)

    def call_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = [list(row) + list(_call(fetch, attempts, *row)) for row in pdf[names].itertuples(index=False)]
            yield pd.DataFrame(out, columns=names + ["status", "body", "fetched_at"])

    return requests.select(*names).repartition(partitions).mapInPandas(call_all, schema)


def fetch_pages(spark: SparkSession, fetch: Fetch, page_size: int, max_pages: int, partitions: int,
                attempts: int = 1) -> DataFrame:
    """Fetches offsets 0, page_size, ... (max_pages of them) in parallel: (offset, status, body, fetched_at).

    ``fetch(offset, limit)`` returns one page. The feed's length is unknown in advance,
    so ``max_pages`` bounds the walk; a walk whose landed pages show no short page did
    not reach the end and must be widened. Pages past the end are cheap empty answers.
    """
    offsets = spark.range(max_pages).select((F.col("id") * page_size).alias("offset"),
                                            F.lit(page_size).cast("long").alias("limit"))
    rows = fetch_rows(offsets, fetch, ["offset", "limit"], partitions, attempts)
    return rows.drop("limit")


def land(responses: DataFrame, path: str, run_ts: dt.datetime) -> DataFrame:
    """Writes fetched responses once, tagged with their run and a unique response_id, and
    returns the landed table read back."""
    tagged = responses.select(
        F.xxhash64(F.lit(str(run_ts)), *[F.col(c) for c in responses.columns]).alias("response_id"),
        "*", F.lit(run_ts.isoformat(sep=" ")).cast("timestamp_ntz").alias("run_ts"))
    tagged.write.mode("append").parquet(path)
    return responses.sparkSession.read.schema(tagged.schema).parquet(path)


def read_json_snapshot(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads files each holding one JSON array of records (possibly spanning lines) as rows."""
    return spark.read.schema(schema).option("multiLine", "true").json(path)


class WalkNotFinished(RuntimeError):
    """A paged walk found no short page within its page budget; the feed was not read to its end."""


def land_feed(spark: SparkSession, fetch: Fetch, path: str, run_ts: dt.datetime, page_size: int, max_pages: int,
              partitions: int, attempts: int = 3) -> DataFrame:
    """Fetches a paged feed, lands its pages, and checks that the walk reached the end.

    The landed pages are kept either way (they are the record of what was fetched), but
    a walk whose usable pages hold no short page raises ``WalkNotFinished``: the feed is
    longer than ``max_pages`` pages, or a page failed every attempt before the end, and
    the run must be widened or re-fetched rather than read as complete.
    """
    landed = land(fetch_pages(spark, fetch, page_size, max_pages, partitions, attempts), path, run_ts)
    this_run = landed.where(F.col("run_ts") == F.lit(run_ts.isoformat(sep=" ")).cast("timestamp_ntz"))
    walk = walk_pages(this_run, page_size).agg(
        F.max(F.col("is_end").cast("int")).alias("ended"),
        F.sum((F.col("state") == "failed").cast("int")).alias("failed")).first()
    if not walk.ended or walk.failed:
        raise WalkNotFinished(f"walk at {path}: end found={bool(walk.ended)}, failed offsets={walk.failed or 0}")
    return landed
