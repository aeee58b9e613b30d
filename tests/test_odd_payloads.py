"""Fields of an unexpected type cost only their own value, and broken input is told apart from odd input.

All bodies here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripmart.functions import plain_number
from tripmart.plans import loads
from tripmart.schemas import FORECAST_RESPONSES, LAT_LON_INFO
from tripmart.sources.csv_files import CsvFormatError, field_count, read_csv_strict
from tripmart.sources.flights import flatten_flights
from tripmart.sources.store import append_missing

NOW = dt.datetime(2024, 2, 15, 6)


def _landed(spark, schema, bodies, **values):
    rows = [{"response_id": i, "status": 200, "run_ts": NOW, "fetched_at": NOW, "body": b} | values for i, b in enumerate(bodies)]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)


def test_weather_without_a_named_condition_is_stored_as_empty(spark):
    temp = '"dt":1707955200,"temp":{"max":2,"min":1}'
    body = f'{{"daily":[{{{temp},"weather":[{{"id":800}}]}},{{{temp},"weather":[{{"main":null}}]}},{{{temp},"weather":[{{"main":"Rain"}}]}}]}}'
    responses = _landed(spark, FORECAST_RESPONSES, [body], country="JP", city="Tokyo")
    good, rejected = loads.new_weather_rows(responses)
    assert [r.weather_condition for r in good.orderBy("pos").collect()] == ["", "", "Rain"]
    assert rejected.count() == 0


def test_only_plain_numbers_are_numbers(spark):
    texts = spark.createDataFrame([(t,) for t in ("1.5", "-2", "1e3", "NaN", "Infinity", "1.5d", "", None)], "t string")
    assert [r[0] for r in texts.select(plain_number(F.col("t"))).collect()] == [1.5, -2.0, 1000.0, None, None, None, None, None]


def test_long_quoted_fields_are_counted(spark):
    lines = spark.createDataFrame([('a,"' + 'x,""y' * 20_000 + '",c',), ('"","a""",b',)], "line string")
    assert [r[0] for r in lines.select(field_count(F.col("line"))).collect()] == [3, 3]


@pytest.mark.parametrize("text", ["city,country,lat,lon\nTokyo,JP,1,2\n", "JP,Tokyo,1,2\n", "country,city,lat,lon\nJP,Tokyo,NaN,2\n"])
def test_a_wrong_header_or_number_fails_the_load(spark, tmp_path, text):
    (tmp_path / "places.csv").write_text(text)
    with pytest.raises(CsvFormatError):
        read_csv_strict(spark, str(tmp_path / "places.csv"), LAT_LON_INFO)


def test_a_quoted_header_is_no_data(spark, tmp_path):
    (tmp_path / "places.csv").write_text('"country","city","lat","lon"\nJP,Tokyo,1,2\n')
    assert [tuple(r) for r in read_csv_strict(spark, str(tmp_path / "places.csv"), LAT_LON_INFO).collect()] == [("JP", "Tokyo", 1.0, 2.0)]


def test_appending_again_adds_nothing(spark, tmp_path):
    rows = spark.createDataFrame([(1, None), (1, None), (2, "a")], "id int, reason string")
    for _ in range(2):
        append_missing(rows, str(tmp_path / "set_aside"))
    assert spark.read.parquet(str(tmp_path / "set_aside")).count() == 3
