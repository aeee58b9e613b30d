"""Data-quality reports over the histories, the dimension and the landed responses.

Every count is computed with aggregates that combine partially on the map side:
distinct counts are taken by grouping on the distinct columns first, so a key stored a
million times costs one row per map task after the first stage, never one task holding
all its copies.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.operators import distinct_with_copies, profile
from tripmart.sources.flights import CURRENCY, FLIGHT_COLUMNS, ORIGIN, PAGE_SIZE, fare_requests, flatten_walk, walk_pages
from tripmart.sources.forecasts import UNITS
from tripmart.sources.landed import (
    CATALOG_PAGES,
    FLIGHT_PAGES,
    FORECAST_RESPONSES,
    OFFER_RESPONSES,
    RATE_RESPONSES,
    triage,
)

# ---------------------------------------------------------------- flight history


def flight_history_distinct(flights: DataFrame) -> DataFrame:
    """One row per distinct flight_info row (NULL equal to NULL) with ``n_copies``."""
    return distinct_with_copies(flights.select(*FLIGHT_COLUMNS))


def flight_changes(flights: DataFrame) -> DataFrame:
    """Flight keys whose stored rows disagree: more than one distinct row per key.

    n_rows counts all rows of the key, n_versions its distinct rows; min_arrival and
    max_arrival are the least and greatest non-NULL arrival times.
    """
    versions = distinct_with_copies(flights.select(*FLIGHT_COLUMNS), "__copies")
    per_key = versions.groupBy("flight_iata", "departure_sched_time").agg(
        F.sum("__copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_versions"),
        F.min("arrival_sched_time").alias("min_arrival"),
        F.max("arrival_sched_time").alias("max_arrival"),
    )
    return per_key.where(F.col("n_versions") > 1).select(
        "flight_iata", "departure_sched_time", F.col("n_rows").cast("bigint"), "n_versions",
        "min_arrival", "max_arrival")


def flight_profile(flights: DataFrame, approx: bool = False) -> DataFrame:
    """Row count, NULL count and distinct values of every flight_info column."""
    return profile(flights, FLIGHT_COLUMNS, approx=approx)


def unknown_destinations(flights: DataFrame, dim: DataFrame) -> DataFrame:
    """Destination codes of the history that the dimension lacks (exact match).

    A NULL code never matches and forms one row of its own.
    """
    codes = dim.select(F.col("city_code").alias("__code"))
    unknown = flights.join(codes, flights["arrival_city"] == codes["__code"], "left_anti")
    keys = unknown.groupBy("arrival_city", "flight_iata", "departure_sched_time").agg(
        F.count(F.lit(1)).alias("__n"))
    return keys.groupBy(F.col("arrival_city").alias("code")).agg(
        F.sum("__n").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_flights"),
        F.min("departure_sched_time").alias("first_departure"),
        F.max("departure_sched_time").alias("last_departure"),
    )


# ---------------------------------------------------------------- dimension


def location_gaps(dim: DataFrame, locations: DataFrame) -> DataFrame:
    """Findings that reconcile the dimension with the coordinates.

    'no_weather_city': a code with a NULL weather city; 'no_location': a code whose
    (country_code, weather_city) matches no location, NULL matching nothing (so a code
    without a weather city is reported under both); 'no_dimension': a location no code
    uses. Repeated source rows give one finding.
    """
    d = dim.select("country_code", "city_code", "weather_city")
    loc = locations.select(F.col("country").alias("__lc"), F.col("city").alias("__lcity")).distinct()
    no_city = d.where(F.col("weather_city").isNull()).select(
        F.lit("no_weather_city").alias("kind"), F.col("country_code").alias("country"),
        F.col("weather_city").alias("city"), "city_code")
    no_loc = d.join(loc, (d["country_code"] == loc["__lc"]) & (d["weather_city"] == loc["__lcity"]),
                    "left_anti").select(
        F.lit("no_location").alias("kind"), F.col("country_code").alias("country"),
        F.col("weather_city").alias("city"), "city_code")
    no_dim = loc.join(d, (loc["__lc"] == d["country_code"]) & (loc["__lcity"] == d["weather_city"]),
                      "left_anti").select(
        F.lit("no_dimension").alias("kind"), F.col("__lc").alias("country"), F.col("__lcity").alias("city"),
        F.lit(None).cast("string").alias("city_code"))
    return no_city.unionByName(no_loc).unionByName(no_dim).distinct()


DIMENSION_COLUMNS = ("country_code", "city_name", "city_code", "country_name", "unused", "weather_city",
                     "country_kor")


def dimension_duplicates(dim: DataFrame) -> DataFrame:
    """City codes listed more than once, with their number of rows and distinct rows."""
    versions = distinct_with_copies(dim.select(*DIMENSION_COLUMNS), "__copies")
    per_code = versions.groupBy("city_code").agg(
        F.sum("__copies").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
    return per_code.where(F.col("n_rows") > 1)


# ---------------------------------------------------------------- marts


def destination_flight_counts(board: DataFrame) -> DataFrame:
    """Daily flights per destination: distinct flights and board rows per (today, country, city)."""
    per_flight = board.groupBy("today", "country_code", "city_code", "flight_iata", "departure_datetime").agg(
        F.count(F.lit(1)).alias("__n"), F.min("arrival_country").alias("__country"),
        F.min("arrival_city").alias("__city"))
    return per_flight.groupBy("today", "country_code", "city_code").agg(
        F.min("__country").alias("arrival_country"), F.min("__city").alias("arrival_city"),
        F.count(F.lit(1)).alias("n_flights"), F.sum("__n").cast("bigint").alias("n_rows"))


def cheapest_fare_by_destination(priced: DataFrame) -> DataFrame:
    """Lowest and highest fare per (today, city_code), priced flights and the cheapest flight.

    cheapest_flight is the smallest flight code among rows holding the lowest price.
    """
    per_flight = priced.groupBy("today", "city_code", "flight_iata", "departure_datetime").agg(
        F.min("country_code").alias("__cc"), F.min("price").alias("__min"), F.max("price").alias("__max"))
    return per_flight.groupBy("today", "city_code").agg(
        F.min("__cc").alias("country_code"),
        F.min("__min").alias("min_price"),
        F.max("__max").alias("max_price"),
        F.count(F.lit(1)).alias("n_priced"),
        F.min(F.struct("__min", "flight_iata")).getField("flight_iata").alias("cheapest_flight"),
    )


def fare_per_key(fares: DataFrame) -> DataFrame:
    """One fare per (flight, departure, cabin): the lowest known price.

    created_date is the smallest among rows holding that price (among all rows when
    every price is NULL); a NULL cabin is a key value of its own.
    """
    best = F.min(F.struct(F.col("price").isNull().alias("__no_price"), "price", "created_date"))
    out = fares.groupBy("flight_iata", "departure_sched_time", "cabin").agg(
        best.alias("__b"), F.count(F.lit(1)).alias("n_rows"))
    return out.select("flight_iata", "departure_sched_time", "cabin", F.col("__b.price").alias("price"),
                      F.col("__b.created_date").alias("created_date"), "n_rows")


# ---------------------------------------------------------------- landed responses


def response_triage(landed: dict[str, DataFrame]) -> DataFrame:
    """Every landed attempt of every source, classified ok, empty or failed."""
    sources = {s.name: s for s in (FLIGHT_PAGES, OFFER_RESPONSES, FORECAST_RESPONSES, RATE_RESPONSES,
                                   CATALOG_PAGES)}
    parts = [triage(df.select("response_id", "status", "body"), sources[name])
             .select(F.lit(name).alias("source"), "response_id", "status", "state", "n_items")
             for name, df in landed.items()]
    return reduce(DataFrame.unionByName, parts)


def _attempts(df: DataFrame, keys: list[str], usable) -> DataFrame:
    latest = F.struct("fetched_at", "response_id")
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max_by("status", latest).alias("last_status"),
        F.max(usable.cast("int")).alias("__any_usable"),
    )


def _request_text(*parts) -> F.Column:
    return F.concat_ws("|", *[F.coalesce(p.cast("string"), F.lit("")) for p in parts])


# The request keys of each source, besides the run, and their types.
REQUEST_KEYS = {"kind": "string", "offset": "long", "destination": "string", "departure_date": "string", "country": "string", "city": "string"}


def unanswered_requests(landed: dict[str, DataFrame]) -> DataFrame:
    """Requests whose attempts never produced a usable (ok or empty) response, with a typed column per request key.

    Flight pages count as usable only with a ``data`` array, and offsets past a run's
    end are left out. Columns of keys that a source does not have are NULL; ``request`` joins its own with '|'.
    """
    out = []
    for source in (FLIGHT_PAGES, OFFER_RESPONSES, FORECAST_RESPONSES, RATE_RESPONSES, CATALOG_PAGES):
        if source.name not in landed:
            continue
        responses, keys = landed[source.name], [k for k in source.keys if k != "run_ts"]
        if source is FLIGHT_PAGES:
            # The walk parses the bodies once and marks offsets without a usable attempt as
            # failed; counting attempts needs no body, so that scan skips the body column.
            failed = walk_pages(responses).where(F.col("state") == "failed").select("run_ts", "offset")
            missing = _attempts(responses, ["run_ts", "offset"], F.lit(False)).join(failed, ["run_ts", "offset"])
        else:
            marked = triage(responses, source)
            missing = _attempts(marked, ["run_ts", *keys], F.col("state").isin("ok", "empty")).where(F.col("__any_usable") == 0)
        own = [F.col(k) if k in keys else F.lit(None).cast(kind).alias(k) for k, kind in REQUEST_KEYS.items()]
        out.append(missing.select(F.lit(source.name).alias("source"), "run_ts", *own, _request_text(*map(F.col, keys)).alias("request"), "attempts", "last_status"))
    return reduce(DataFrame.unionByName, out)


def refetch_list(landed: dict[str, DataFrame]) -> DataFrame:
    """The unanswered requests, with their number of attempts and the last one's status."""
    return unanswered_requests(landed).select("source", "request", "run_ts", "attempts", "last_status")


def refetch_plan(landed: dict[str, DataFrame], locations: DataFrame) -> DataFrame:
    """The unanswered requests as URL parameters, ready to be sent again.

    ``params`` holds 'name=value' texts, unencoded and without access keys. A forecast is asked for by the
    coordinates of its location, in ``lat`` and ``lon``: one request per stored location, or one without coordinates if there is none.
    """
    def value(name: str, key: str) -> Column:
        return F.concat(F.lit(f"{name}="), F.coalesce(F.col(key).cast("string"), F.lit("")))

    params = {
        FLIGHT_PAGES: [F.lit(f"dep_iata={ORIGIN}"), value("offset", "offset"), F.lit(f"limit={PAGE_SIZE}")],
        CATALOG_PAGES: [value("offset", "offset"), F.lit(f"limit={PAGE_SIZE}")],
        OFFER_RESPONSES: [F.lit(f"originLocationCode={ORIGIN}"), value("destinationLocationCode", "destination"), value("departureDate", "departure_date"),
                          F.lit(f"currencyCode={CURRENCY}"), F.lit("adults=1"), F.lit("nonStop=true")],
        RATE_RESPONSES: [F.lit("data=AP01")],
        FORECAST_RESPONSES: [F.lit(f"units={UNITS}")],
    }
    chosen = F.coalesce(*[F.when(F.col("source") == source.name, F.array(*parts)) for source, parts in params.items()])
    places = locations.select(F.col("country").alias("__country"), F.col("city").alias("__city"), "lat", "lon")
    requests = unanswered_requests(landed)
    # Only forecast requests have a country and a city, so no other request finds a location.
    placed = requests.join(places, (F.col("country") == F.col("__country")) & (F.col("city") == F.col("__city")), "left")
    return placed.select("source", "run_ts", *REQUEST_KEYS, chosen.alias("params"), "lat", "lon")


def fare_request_coverage(pages: DataFrame, offers: DataFrame) -> DataFrame:
    """Each run's fare searches against what landed.

    state: 'unrequested' for landed keys no search asked for, else 'missing' (no
    attempt), 'ok' (an ok attempt), 'empty' (an empty one) or 'failed'. n_offers is the
    offer count of the response the offer flattening uses, 0 if none.
    """
    keys = ["run_ts", "destination", "departure_date"]
    requests = fare_requests(flatten_walk(walk_pages(pages))).select(*keys, F.lit(True).alias("__req"))
    marked = triage(offers, OFFER_RESPONSES)
    ok_latest = F.when(F.col("state") == "ok", F.struct("fetched_at", "response_id"))
    att = marked.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max((F.col("state") == "ok").cast("int")).alias("__ok"),
        F.max((F.col("state") == "empty").cast("int")).alias("__empty"),
        F.max_by("n_items", ok_latest).alias("__n"),
    )
    j = requests.join(att, keys, "full_outer")
    state = (F.when(F.col("__req").isNull(), F.lit("unrequested"))
             .when(F.col("attempts").isNull(), F.lit("missing"))
             .when(F.col("__ok") == 1, F.lit("ok"))
             .when(F.col("__empty") == 1, F.lit("empty"))
             .otherwise(F.lit("failed")))
    return j.select(*keys, state.alias("state"), F.coalesce(F.col("__n").cast("bigint"), F.lit(0)).alias("n_offers"),
                    F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts"))


__all__ = [
    "cheapest_fare_by_destination",
    "destination_flight_counts",
    "dimension_duplicates",
    "fare_conflicts",
    "fare_per_key",
    "fare_request_coverage",
    "fare_search_trend",
    "flight_changes",
    "flight_history_distinct",
    "flight_profile",
    "forecast_revisions",
    "location_gaps",
    "rate_revisions",
    "refetch_list",
    "response_triage",
    "unknown_destinations",
]


# ---------------------------------------------------------------- version reports


def fare_conflicts(fares: DataFrame) -> DataFrame:
    """Fare keys (flight, departure, cabin; a NULL cabin is a value) stored with more than one price.

    n_rows counts the key's rows, n_prices its distinct non-NULL prices and n_null_prices
    its rows without a price; min_price and max_price bound the stored prices.
    """
    per_price = fares.groupBy("flight_iata", "departure_sched_time", "cabin", "price").agg(
        F.count(F.lit(1)).alias("__n"))
    per_key = per_price.groupBy("flight_iata", "departure_sched_time", "cabin").agg(
        F.sum("__n").cast("bigint").alias("n_rows"),
        F.count("price").alias("n_prices"),
        F.coalesce(F.sum(F.when(F.col("price").isNull(), F.col("__n"))), F.lit(0)).cast("bigint").alias("n_null_prices"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
    return per_key.where(F.col("n_prices") > 1)


def forecast_revisions(weather: DataFrame) -> DataFrame:
    """Forecast keys (weather_date, country, city) stored in more than one version.

    n_versions counts stored rows, n_forecasts the distinct (condition, max, min, rain)
    forecasts among them; first_created and last_created bound the load times, and
    max_temp_spread is how far the stored maximum temperatures lie apart.
    """
    forecast = ["weather_condition", "max_temp", "min_temp", "rain_amount"]
    per_forecast = weather.groupBy("weather_date", "country", "city", *forecast).agg(
        F.count(F.lit(1)).alias("__n"), F.min("created_date").alias("__first"), F.max("created_date").alias("__last"))
    per_key = per_forecast.groupBy("weather_date", "country", "city").agg(
        F.sum("__n").cast("bigint").alias("n_versions"),
        F.count(F.lit(1)).alias("n_forecasts"),
        F.min("__first").alias("first_created"),
        F.max("__last").alias("last_created"),
        (F.max("max_temp") - F.min("max_temp")).alias("max_temp_spread"),
    )
    return per_key.where(F.col("n_versions") > 1)


def rate_revisions(rates: DataFrame) -> DataFrame:
    """Rate keys (exchange_date, country) stored in more than one version.

    n_versions counts stored rows, n_rates the distinct rates; min_rate and max_rate
    bound them, first_created and last_created bound the load times.
    """
    per_rate = rates.groupBy("exchange_date", "country", "exchange_rate").agg(
        F.count(F.lit(1)).alias("__n"), F.min("created_date").alias("__first"), F.max("created_date").alias("__last"))
    per_key = per_rate.groupBy("exchange_date", "country").agg(
        F.sum("__n").cast("bigint").alias("n_versions"),
        F.count("exchange_rate").alias("n_rates"),
        F.min("exchange_rate").alias("min_rate"),
        F.max("exchange_rate").alias("max_rate"),
        F.min("__first").alias("first_created"),
        F.max("__last").alias("last_created"),
    )
    return per_key.where(F.col("n_versions") > 1)


def fare_search_trend(offers: DataFrame) -> DataFrame:
    """Per destination, departure date and run: the lowest offered fare of that run's search.

    The fare history keeps only the first price seen for a flight; this report keeps
    every search, so price movement before departure stays visible. n_offers counts the
    offers with a price; cheapest_flight is the smallest flight code at the lowest price.
    Searches without a priced offer do not appear.
    """
    priced = offers.where(F.col("price").isNotNull())
    return priced.groupBy("destination", "departure_date", "run_ts").agg(
        F.min("price").alias("min_price"),
        F.count(F.lit(1)).alias("n_offers"),
        F.min(F.struct("price", "flight_iata")).getField("flight_iata").alias("cheapest_flight"),
    )
