"""Reading the landed and stored tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir`` (one Parquet file or folder per table)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Reads table ``name`` from ``data_dir`` with its declared schema.

    Declaring the schema keeps types fixed (timestamps are wall-clock TIMESTAMP_NTZ) and
    skips schema inference; Catalyst prunes the columns a plan does not use and pushes
    its filters into the Parquet scan.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))
