"""Command line: run one job over a data folder.

    python -m tripmart priced_flights --data /data/travel --as-of 2024-02-15
    python -m tripmart --list
"""

from __future__ import annotations

import argparse
import inspect
from datetime import datetime
from zoneinfo import ZoneInfo

from pyspark.sql import SparkSession

from tripmart.jobs import AS_OF_CONF, catalog, dashboard, fares, flights, landed, rates, weather

MODULES = (flights, fares, rates, weather, catalog, landed, dashboard)


def jobs() -> dict:
    """Every job entry point by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "data_dir"]:
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tripmart", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("--data", help="folder holding one Parquet table per name")
    parser.add_argument("--as-of", help="business day yyyy-MM-dd for the daily jobs (default: today in Seoul)")
    parser.add_argument("--warehouse", help="folder the jobs write their tables under")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return
    builder = SparkSession.builder.appName(f"tripmart-{args.job}")
    if args.warehouse:
        builder = builder.config("spark.tripmart.warehouse", args.warehouse)
    spark = builder.getOrCreate()
    fn = registry[args.job]
    as_of = args.as_of or spark.conf.get(AS_OF_CONF, None) or datetime.now(ZoneInfo("Asia/Seoul")).date().isoformat()
    kwargs = {"as_of": as_of} if "as_of" in inspect.signature(fn).parameters else {}
    fn(spark, args.data, **kwargs).show(args.show, truncate=False)


if __name__ == "__main__":
    main()
