"""Incremental loads with Structured Streaming.

A landing folder of Parquet files is read as a file stream; each micro-batch is folded
into the stored history with ``foreachBatch``, and the history table is the only state.
There is no watermark: a row for any date may arrive at any time, and versions come from
the ``run_ts`` stored with each landed response, never from processing time, so a replay
gives the same tables. Every fold is idempotent (anti-join inserts, deterministic
upserts), so a micro-batch replayed after a failure changes nothing, and the checkpoint
lets a stopped stream resume with no loss and no repeats.

The feed and fare folds re-judge every run a micro-batch touches over all pages landed
for that run so far, because a run's pages may arrive over several micro-batches and
its walk's end and retries depend on all of them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tripmart.plans import loads
from tripmart.schemas import FLIGHT_PAGES, FORECAST_RESPONSES, OFFER_RESPONSES, RATE_RESPONSES

Fold = Callable[[DataFrame, int], None]


def run_stream(spark: SparkSession, landing_path: str, schema: T.StructType, fold: Fold, checkpoint: str,
               max_files_per_trigger: int = 64) -> StreamingQuery:
    """Folds every file landed so far into the store, one micro-batch per ``max_files_per_trigger`` files.

    Files are taken in the order they landed (modification time), from the folder and
    its subfolders. Runs with ``availableNow``: it processes what has landed, then
    stops; run it again (same checkpoint) to pick up files landed since.
    """
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
              .option("recursiveFileLookup", "true").parquet(landing_path))
    query = (stream.writeStream.foreachBatch(fold).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def _touched_runs(batch: DataFrame, landing_path: str, schema: T.StructType) -> DataFrame:
    """All landed rows of the runs present in ``batch`` (a fresh listing of the folder).

    A micro-batch holds few runs, so Spark broadcasts their times, by its size check, and
    filters the landed rows where they are scanned.
    """
    landed = batch.sparkSession.read.schema(schema).option("recursiveFileLookup", "true").parquet(landing_path)
    runs = batch.select(F.col("run_ts").alias("touched")).distinct()
    return landed.join(runs, F.col("run_ts") == F.col("touched"), "left_semi")


def _newest_run(pages: DataFrame) -> Column:
    newest = pages.agg(F.max("run_ts").cast("string")).first()[0]
    return F.lit(newest).cast("timestamp_ntz")


def stream_flight_ingest(spark: SparkSession, landing_path: str, history_path: str, checkpoint: str,
                         failed_path: str | None = None, max_files_per_trigger: int = 64,
                         last_run_complete: bool = False) -> StreamingQuery:
    """Appends unseen flights from newly landed feed pages to the flight history.

    Runs land one after another. The newest run is open: its pages after a missing or failed
    offset wait, since a page still to come may end the walk before them. They are loaded
    once the gap is filled or a later run lands, or at the end if ``last_run_complete``
    says that no more pages of the newest run will come.
    """
    def landed() -> DataFrame:
        return spark.read.schema(FLIGHT_PAGES).option("recursiveFileLookup", "true").parquet(landing_path)

    def fold(batch: DataFrame, epoch_id: int) -> None:
        # The run before the batch's newest one may have pages that waited for it to close.
        runs = batch.select("run_ts").distinct()
        before = _newest_run(landed().where(F.col("run_ts") < _newest_run(batch)).join(runs, "run_ts", "left_anti"))
        pages = landed().join(runs.union(spark.range(1).select(before)), "run_ts", "left_semi").select(*FLIGHT_PAGES.fieldNames())
        loads.ingest_flights(pages, history_path, failed_path, _newest_run(landed()))

    query = run_stream(spark, landing_path, FLIGHT_PAGES, fold, checkpoint, max_files_per_trigger)
    if last_run_complete:
        loads.ingest_flights(landed().where(F.col("run_ts") == _newest_run(landed())), history_path, failed_path)
    return query


def stream_fare_ingest(spark: SparkSession, landing_path: str, history_path: str, checkpoint: str,
                       failed_path: str | None = None, max_files_per_trigger: int = 64) -> StreamingQuery:
    """Inserts fares whose key is new from newly landed fare searches; stored prices never change."""
    def fold(batch: DataFrame, epoch_id: int) -> None:
        loads.ingest_fares(_touched_runs(batch, landing_path, OFFER_RESPONSES), history_path, failed_path)
    return run_stream(spark, landing_path, OFFER_RESPONSES, fold, checkpoint, max_files_per_trigger)


def stream_rate_upsert(spark: SparkSession, landing_path: str, history_path: str, checkpoint: str,
                       rejects_path: str | None = None, max_files_per_trigger: int = 64) -> StreamingQuery:
    """Upserts newly landed rate snapshots; a late, older version never wins."""
    def fold(batch: DataFrame, epoch_id: int) -> None:
        loads.ingest_rates(batch, history_path, rejects_path)
    return run_stream(spark, landing_path, RATE_RESPONSES, fold, checkpoint, max_files_per_trigger)


def stream_weather_upsert(spark: SparkSession, landing_path: str, history_path: str, checkpoint: str,
                          rejects_path: str | None = None, max_files_per_trigger: int = 64) -> StreamingQuery:
    """Upserts newly landed forecasts; a late, older forecast never wins."""
    def fold(batch: DataFrame, epoch_id: int) -> None:
        loads.ingest_weather(batch, history_path, rejects_path)
    return run_stream(spark, landing_path, FORECAST_RESPONSES, fold, checkpoint, max_files_per_trigger)
