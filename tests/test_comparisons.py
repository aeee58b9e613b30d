"""Forecast reliability and the audit of loads, against plain-Python versions."""

from __future__ import annotations

from collections import Counter, defaultdict
from statistics import fmean

import pytest

from tests import bruteforce
from tripmart.jobs import weather

FOLDERS = ["sf0.01", "odd"]
FORECAST = ("weather_date", "country", "city", "weather_condition", "max_temp", "min_temp", "rain_amount", "created_date")


@pytest.mark.parametrize("folder", FOLDERS)
def test_forecast_reliability(spark, root, folder):
    d = f"{root}/{folder}"
    loaded = [{**r, "created_date": r["run_ts"]} for r in bruteforce.weather_conformance(d) if r["ok"]]
    versions = {tuple(r[c] for c in FORECAST) for r in bruteforce.load(d, "weather") + loaded}
    came = {(r["weather_date"], r["country"], r["city"]): r for r in bruteforce.weather_ingest(d) if r["created_date"].date() >= r["weather_date"]}
    groups = defaultdict(list)
    for day, country, city, condition, high, low, rain, made in versions:
        ahead, real = (day - made.date()).days, came.get((day, country, city))
        if real and ahead > 0:
            groups[country, ahead].append((abs(high - real["max_temp"]), abs(low - real["min_temp"]), condition == real["weather_condition"],
                                           (rain > 0) == (real["rain_amount"] > 0)))
    got = {(r.country, r.days_ahead): r for r in weather.forecast_reliability(spark, d).collect()}
    assert got.keys() == groups.keys() and got
    for key, rows in groups.items():
        assert got[key].n_forecasts == len(rows)
        assert list(got[key])[3:] == pytest.approx([fmean(values) for values in zip(*rows, strict=True)])


def _first(rows, key, order, stored):
    """How many rows of each run a load inserts: the first of each key that is not stored yet."""
    seen, inserted = {tuple(r[c] for c in key) for r in stored}, Counter()
    for r in sorted(rows, key=lambda r: tuple(r[c] for c in order)):
        k = tuple(r[c] for c in key)
        inserted[r["run_ts"]] += k not in seen
        seen.add(k)
    return inserted
