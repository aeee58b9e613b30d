"""Job entry points: each reads the tables of a data folder and runs one job.

Every function takes ``(spark, data_dir, ...)`` and returns a DataFrame. Jobs that load
or publish tables write them to the session's warehouse (see ``run_store``), into which
the first run imports the data folder's stored histories, and return the tables as
stored; read-only jobs return their result lazily.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tripmart.sources.store import WAREHOUSE_CONF, Warehouse, path_exists
from tripmart.sources.tables import read_table

# The business day the daily jobs report on when neither the caller nor the session
# (``spark.tripmart.as_of``) names one.
DEFAULT_AS_OF = "2024-02-15"
AS_OF_CONF = "spark.tripmart.as_of"


def business_day(spark: SparkSession, as_of: str | None) -> str:
    """``as_of`` if given, else the session's ``spark.tripmart.as_of``, else ``DEFAULT_AS_OF``."""
    return as_of or spark.conf.get(AS_OF_CONF, None) or DEFAULT_AS_OF


def run_store(spark: SparkSession, job: str) -> Warehouse:
    """The warehouse that ``job`` writes to.

    If the session names one (``spark.tripmart.warehouse``), its tables last: every run
    finds those of the runs before. Otherwise this run gets a fresh folder of its own.
    """
    store = Warehouse.for_session(spark)
    return store if spark.conf.get(WAREHOUSE_CONF, None) else store.scoped(job)


def import_history(store: Warehouse, name: str, history: DataFrame, seed: Callable[[DataFrame, str], None]) -> None:
    """Stores ``history`` with ``seed`` as the table ``name``, unless an earlier run has done so.

    Only a complete table counts. An import that broke off leaves a folder on which ``seed`` fails.
    """
    if not path_exists(store.spark, f"{store.path(name)}/_SUCCESS"):
        seed(history, store.path(name))


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of ``data_dir`` with its declared schema."""
    return read_table(spark, data_dir, name)
