"""Sending requests with repeats, and keeping every answer.

Every try is landed in a table of attempts before anything reads its answer. What to send next is
decided from that table alone, so a request is never sent again for having been answered, however
often a result is read, and a run that broke off goes on where it stopped.

The client is a function ``send`` from requests (their keys and ``attempt``, the number of the try) to
answers (the same columns with ``status`` and ``body``). Around a web client this is
``fetch.fetch_rows``, which turns an exception into an answer without a status, so that one failure stops no other request.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.operators import insert_absent
from tripmart.sources.flights import PAGE_SIZE
from tripmart.sources.landed import OFFER_RESPONSES, triage
from tripmart.sources.payloads import with_items
from tripmart.sources.store import BODY_GROUPS, drop_materialized, materialize, path_exists, read_stored

Send = Callable[[DataFrame], DataFrame]
Judge = Callable[[DataFrame], DataFrame]

OUTAGE_PAGES = 64  # a feed that fails on so many pages in a row is down


class FeedDown(RuntimeError):
    """No page of a long stretch of a feed could be fetched."""


def _log(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return read_stored(spark, path, schema) if path_exists(spark, path) else spark.createDataFrame([], schema)


def send_requests(requests: DataFrame, keys: Sequence[str], send: Send, judge: Judge, path: str, tries: int = 3) -> DataFrame:
    """Sends each request until an answer is good, at most ``tries`` times; returns all tries of ``requests``.

    ``judge`` adds the boolean ``failed`` to answers. Equal requests are one. Tries are kept in the table of attempts at
    ``path``; a request that it holds is sent again only if its last try failed and more are allowed.
    """
    spark = requests.sparkSession
    requests = requests.select(*keys).distinct()
    schema = judge(send(requests.withColumn("attempt", F.lit(1)))).schema
    for attempt in range(1, tries + 1):
        log = _log(spark, path, schema)
        asked = requests if attempt == 1 else log.where((F.col("attempt") == attempt - 1) & F.col("failed")).select(*keys)
        due, due_path = materialize(insert_absent(asked, log.where(F.col("attempt") == attempt), keys), path)
        if not due.isEmpty():
            # Answers are landed as they come, neither shuffled nor sorted, since their bodies are large.
            answers = judge(send(due.withColumn("attempt", F.lit(attempt)))).drop("attempt")
            answers.write.mode("append").options(**BODY_GROUPS).parquet(f"{path.rstrip('/')}/attempt={attempt}")
        drop_materialized(spark, due_path)
    wanted = requests.select(*[F.col(k).alias(f"__{k}") for k in keys])
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys])
    return _log(spark, path, schema).join(wanted, same, "left_semi")


def judge_searches(answers: DataFrame) -> DataFrame:
    """A fare search failed unless its status is 200 and its body is JSON; finding no fare is an answer."""
    return triage(answers, OFFER_RESPONSES).withColumn("failed", F.col("state") == "failed").drop("state", "n_items")


def judge_pages(answers: DataFrame) -> DataFrame:
    """A feed page failed unless its status is 200 and its body lists flights, if only none; adds their number ``n_flights``."""
    parsed = with_items(answers, "data")
    n_flights = F.when(F.col("status") == 200, F.array_size("items")).cast("int")
    return parsed.select(*answers.columns, n_flights.isNull().alias("failed"), n_flights.alias("n_flights"))


def search_fares(requests: DataFrame, send: Send, path: str, tries: int = 3) -> DataFrame:
    """Runs fare searches (run_ts, destination, departure_date) and returns every try with its answer."""
    return send_requests(requests, ["run_ts", "destination", "departure_date"], send, judge_searches, path, tries)


def walk_feed(runs: DataFrame, send: Send, path: str, page_size: int = PAGE_SIZE, tries: int = 6) -> DataFrame:
    """Fetches the pages of each run's feed up to the first short one, and returns every try of these.

    The length of a feed is unknown. So runs ask for ever longer stretches of pages, all pages of a stretch at
    once, until a page with fewer than ``page_size`` flights turns up. Failed pages do not end a
    walk, but a run of which ``OUTAGE_PAGES`` pages or more in a row all failed raises ``FeedDown``.
    """
    spark, open_runs, first, length = runs.sparkSession, runs.select("run_ts").distinct(), 0, 4
    while True:
        offsets = F.sequence(*(F.lit(n * page_size).cast("long") for n in (first, first + length - 1, 1)))
        stretch = send_requests(open_runs.select("run_ts", F.explode(offsets).alias("offset")), ["run_ts", "offset"], send, judge_pages, path, tries)
        log = _log(spark, path, stretch.schema)
        ends = log.where(F.col("n_flights") < page_size).groupBy("run_ts").agg(F.min("offset").alias("end"))
        open_runs = insert_absent(runs.select("run_ts").distinct(), ends, ["run_ts"])
        if open_runs.isEmpty():
            return log.join(ends, "run_ts").where("offset <= end").join(runs.select("run_ts").distinct(), "run_ts", "left_semi").select(*log.columns)
        answered = log.where((F.col("offset") >= first * page_size) & ~F.col("failed"))
        if length >= OUTAGE_PAGES and not insert_absent(open_runs, answered, ["run_ts"]).isEmpty():
            raise FeedDown(f"a run got none of {length} pages from offset {first * page_size} on")
        first, length = first + length, length * 2
