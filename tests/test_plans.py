"""Plan checks: the physical plans are the ones the design relies on."""

from __future__ import annotations

import contextlib
import io

import pytest

from tripmart.jobs import  flights, table
from tripmart.operators import insert_absent
from tripmart.plans import loads, marts
from tripmart.sources import flights as feed
from tripmart.sources.store import materialize

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_board_broadcasts_the_dimension_and_pushes_the_day_to_the_scan(spark, root):
    d = f"{root}/sf0.01"
    board = marts.flight_board(table(spark, d, "flight_info"), table(spark, d, "country_city_code"), "2024-02-15")
    priced = marts.priced_flights(board, table(spark, d, "flight_price"), "2024-02-15")
    plan = plan_of(priced)
    assert "BroadcastHashJoin" in plan
    assert plan.count("GreaterThanOrEqual(departure_sched_time") >= 2
    priced.collect()
    final = priced._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "SortMergeJoin" not in final and "BroadcastHashJoin" in final


def test_page_walk_shuffles_no_flights(spark, root):
    plan = plan_of(flights.page_walk(spark, f"{root}/sf0.001"))
    exchanged = [b for b in plan.split("\n\n") if ") Exchange" in b]
    assert exchanged and all("data" not in b and "items" not in b and "body" not in b for b in exchanged)


def test_top_one_per_key_combines_before_the_shuffle(spark, root):
    d = f"{root}/sf0.01"
    plan = plan_of(marts.rate_history_latest(table(spark, d, "exchange_rate")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_distinct_counts_aggregate_partially(spark, root):
    plan = plan_of(flights.flight_changes(spark, f"{root}/sf0.01"))
    assert "partial_count" in plan


def test_only_needed_columns_are_read(spark, root):
    d = f"{root}/sf0.01"
    plan = plan_of(flights.unknown_destinations(spark, d))
    blocks = [b for b in plan.split("\n\n") if "flight_info.parquet" in b and "ReadSchema" in b]
    schemas = [line for b in blocks for line in b.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("arrival_airport" not in line and "created_date" not in line for line in schemas)


def test_history_is_filtered_by_batch_keys_without_a_shuffle(spark, root, tmp_path):
    d = f"{root}/sf0.01"
    batch, _ = materialize(loads.flight_batch(feed.flatten_flights(table(spark, d, "flight_pages"))),
                           str(tmp_path / "fi"))
    plan = plan_of(insert_absent(batch, table(spark, d, "flight_info"), loads.FLIGHT_KEY))
    assert "LeftSemi" in plan and "LeftAnti" in plan
    assert "Exchange hashpartitioning" not in plan
