"""The optional CSV hop of the flight and fare loads.

Each day's batch is staged as one CSV folder per run date, and staged files are
bulk-loaded tolerantly: good lines become typed rows, bad lines come back as rejects
with a reason and never reach the history tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions import decimal_half_up
from tripmart.schemas import FLIGHT_INFO, FLIGHT_PRICE
from tripmart.sources.csv_files import read_csv_tolerant, read_dated_csv, wall_clock_text, write_dated_csv

STAGING_DATE = "run_date"


def stage_flights(flights: DataFrame, path: str) -> None:
    """Stages flight rows as one CSV folder per run date (the calendar date of run_ts)."""
    rows = flights.select(F.to_date("run_ts").alias(STAGING_DATE), *FLIGHT_INFO.fieldNames())
    write_dated_csv(rows, path, STAGING_DATE)


def stage_fares(fare_rows: DataFrame, path: str) -> None:
    """Stages a fare batch as one CSV folder per run date."""
    rows = fare_rows.select(F.to_date("run_ts").alias(STAGING_DATE), *FLIGHT_PRICE.fieldNames())
    write_dated_csv(rows, path, STAGING_DATE)


def read_staged_flights(spark: SparkSession, path: str) -> DataFrame:
    """Staged flight folders read back with the header and flight_info's types, plus run_date."""
    return read_dated_csv(spark, path, FLIGHT_INFO, STAGING_DATE)


def read_staged_fares(spark: SparkSession, path: str) -> DataFrame:
    """Staged fare folders read back with the header and flight_price's types, plus run_date."""
    return read_dated_csv(spark, path, FLIGHT_PRICE, STAGING_DATE)


def load_staged_flights(spark: SparkSession, path: str) -> DataFrame:
    """Tolerant bulk load of staged flight lines: (line, ok, reason) + flight_info columns.

    A line is ok with exactly seven fields (quotes honoured) and both times readable as
    yyyy-MM-dd HH:mm:ss ('T' or a space, fractions allowed, an offset suffix ignored).
    """
    columns = [
        ("flight_iata", None), ("departure_sched_time", wall_clock_text), ("arrival_city", None),
        ("arrival_airport", None), ("departure_airport", None), ("arrival_sched_time", wall_clock_text),
        ("created_date", None),
    ]
    return read_csv_tolerant(spark, path, columns)


def load_staged_fares(spark: SparkSession, path: str) -> DataFrame:
    """Tolerant bulk load of staged fare lines: (line, ok, reason) + flight_price columns.

    A line is ok with exactly five fields, a readable departure time and a price that,
    when present, is a decimal number (rounded half up to an integer).
    """
    columns = [
        ("flight_iata", None), ("departure_sched_time", wall_clock_text), ("price", decimal_half_up),
        ("cabin", None), ("created_date", None),
    ]
    return read_csv_tolerant(spark, path, columns)
