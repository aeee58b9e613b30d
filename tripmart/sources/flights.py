"""The departures feed: landed pages, the offset walk, and flight rows.

Each daily run walks the feed by offset, 100 flights a page, and stops at the first
short page. Pages land once per fetch attempt, so one offset may have failed tries,
retries and identical re-landings, and pages fetched past the end. The walk is
re-judged here from the landed attempts alone: per (run, offset) the latest usable
attempt counts, the run ends at its smallest short page, and later offsets are ignored.
Arrival order (run_ts, offset, pos) travels with every flight row, because first-wins
dedup downstream depends on it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions import iso_day, wall_clock
from tripmart.operators import first_n_per_key, first_per_key
from tripmart.schemas import FLIGHT_ELEMENT
from tripmart.sources.payloads import with_items

PAGE_SIZE = 100
ORIGIN = "ICN"
CURRENCY = "KRW"

FLIGHT_COLUMNS = ("flight_iata", "departure_sched_time", "arrival_city", "arrival_airport",
                  "departure_airport", "arrival_sched_time", "created_date")


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parses each attempt's body with the explicit page schema.

    ``usable``: status 200 and a JSON object whose ``data`` is an array (empty allowed).
    Only the flight fields the jobs use are materialised from each page.
    """
    # Every attempt belongs to a run; stating it lets both branches of the walk share one
    # parse and one shuffle of the pages.
    attempts = pages.where(F.col("run_ts").isNotNull() & F.col("offset").isNotNull())
    parsed = with_items(attempts, "data", FLIGHT_ELEMENT).withColumn("items", F.when(F.col("status") == 200, F.col("items")))
    # Flights are counted here, so that callers who only need the walk never shuffle them.
    return parsed.select("run_ts", "offset", "response_id", "status", "fetched_at",
                         F.col("items").isNotNull().alias("usable"), F.array_size("items").alias("n_flights"), F.col("items").alias("data"))


def walk_pages(pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """One row per (run_ts, offset) with any attempt that is not past its run's end.

    Columns: run_ts, offset, response_id (of the chosen attempt, NULL if none is usable),
    n_flights, state ('ok' or 'failed'), is_end, and data (the chosen page's flights).
    The chosen attempt is the usable one with the latest fetched_at, ties to the greater
    response_id; a run's end is its smallest usable page with fewer than ``page_size``
    flights, and a run without one has no end.
    """
    return walk_parsed_pages(parse_pages(pages), page_size)


def walk_parsed_pages(parsed: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """``walk_pages`` over already parsed pages."""
    chosen = first_per_key(parsed, ["run_ts", "offset"],
                           [F.col("usable").desc(), F.col("fetched_at").desc(), F.col("response_id").desc()])
    # Each run's end is found on slim rows (no page contents) and joined back on
    # (run_ts, offset), the partitioning the chosen pages already have, so the parsed
    # pages are shuffled once, never again by run.
    slim = chosen.select("run_ts", "offset", "usable", "n_flights")
    ends = (slim.where(F.col("usable") & (F.col("n_flights") < page_size))
            .groupBy("run_ts").agg(F.min("offset").alias("__end")))
    flags = (slim.join(ends, "run_ts", "left")
             .where(F.col("__end").isNull() | (F.col("offset") <= F.col("__end")))
             .select("run_ts", "offset", "__end"))
    walked = chosen.join(flags, ["run_ts", "offset"])
    return walked.select(
        "run_ts", "offset",
        F.when(F.col("usable"), F.col("response_id")).alias("response_id"),
        F.col("n_flights").cast("int").alias("n_flights"),
        F.when(F.col("usable"), F.lit("ok")).otherwise(F.lit("failed")).alias("state"),
        F.coalesce(F.col("offset") == F.col("__end"), F.lit(False)).alias("is_end"),
        F.when(F.col("usable"), F.col("data")).alias("data"),
    )


def page_walk(pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """The walk decision per (run_ts, offset), without the page contents."""
    return walk_pages(pages, page_size).drop("data")


def settled_pages(walked: DataFrame, open_run: Column, page_size: int = PAGE_SIZE) -> DataFrame:
    """The walked pages that pages still to come for ``open_run`` cannot rule out.

    While a run is still landing, a page after a missing or failed offset may turn out to lie
    past the run's end. So of the open run only the pages before its first gap are kept; other runs keep all.
    """
    ok = walked.where((F.col("run_ts") == open_run) & (F.col("state") == "ok")).select("run_ts", "offset")
    place = (F.row_number().over(Window.partitionBy("run_ts").orderBy("offset")) - 1) * page_size
    reach = ok.withColumn("place", place).where("offset = place").agg(F.max("offset")).first()[0]
    return walked.where((F.col("run_ts") != open_run) | (F.col("offset") <= F.lit(-1 if reach is None else reach)))


def flatten_walk(walked: DataFrame) -> DataFrame:
    """One flight row per element of each 'ok' page, in arrival order.

    Departure and arrival are the first 19 characters of the ISO text read as wall-clock
    time (the offset suffix is dropped, never applied); created_date is the first 10.
    Elements with no flight number or no departure text are dropped; text is kept as is.
    """
    ok = walked.where(F.col("state") == "ok").select("run_ts", "offset", F.posexplode("data").alias("pos", "e"))
    ok = ok.where(F.col("e.flight.iata").isNotNull() & F.col("e.departure.scheduled").isNotNull())
    return ok.select(
        "run_ts", "offset", "pos",
        F.col("e.flight.iata").alias("flight_iata"),
        wall_clock(F.col("e.departure.scheduled")).alias("departure_sched_time"),
        F.col("e.arrival.iata").alias("arrival_city"),
        F.col("e.arrival.airport").alias("arrival_airport"),
        F.col("e.departure.airport").alias("departure_airport"),
        wall_clock(F.col("e.arrival.scheduled")).alias("arrival_sched_time"),
        iso_day(F.col("e.departure.scheduled")).alias("created_date"),
    )


def flatten_flights(pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Flight rows of the pages each run's walk uses: (run_ts, offset, pos) + flight columns."""
    return flatten_walk(walk_pages(pages, page_size))


def extract_preview(flights: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` flights of each run in (offset, pos) order, ranked 1..n."""
    top = first_n_per_key(flights, ["run_ts"], [F.col("offset"), F.col("pos")], n)
    return top.select("run_ts", "rank", *FLIGHT_COLUMNS)


def fare_requests(flights: DataFrame, origin: str = ORIGIN, currency: str = CURRENCY) -> DataFrame:
    """The fare searches of each run: one per destination flown on the run's anchor date.

    The anchor is the created_date of the run's first flight in (offset, pos) order;
    each search carries the fixed terms (origin, currency, one adult, non-stop).
    """
    # Both sides are partial aggregates (one row per run, one per run, destination and
    # date), so no flight row is shuffled by run, however many flights a run lists.
    anchors = flights.groupBy("run_ts").agg(
        F.min_by("created_date", F.struct("offset", "pos")).alias("departure_date"))
    flown = (flights.where(F.col("arrival_city").isNotNull())
             .select("run_ts", F.col("arrival_city").alias("destination"), F.col("created_date").alias("departure_date"))
             .distinct())
    req = flown.join(anchors, ["run_ts", "departure_date"])
    return req.select(
        "run_ts", F.lit(origin).alias("origin"), "destination", "departure_date",
        F.lit(currency).alias("currency"), F.lit(1).cast("int").alias("adults"),
        F.lit(True).alias("non_stop"))
