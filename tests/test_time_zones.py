"""Results do not depend on the session time zone: every time is wall-clock."""

from __future__ import annotations

from collections import Counter

import pytest

from tripmart.jobs import fares, flights, rates, weather

JOBS = [flights.flight_board, flights.flatten_flights, flights.page_walk, fares.flatten_offers,
        weather.flatten_forecast, rates.rate_conformance, flights.flight_routes, weather.weather_today]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_same_rows_in_any_session_zone(spark, root, job):
    data_dir = f"{root}/sf0.01"
    results = []
    for zone in ("UTC", "America/New_York", "Asia/Seoul"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            results.append(Counter(tuple(r) for r in job(spark, data_dir).collect()))
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert results[0] == results[1] == results[2]
