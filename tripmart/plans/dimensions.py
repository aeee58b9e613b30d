"""Loads of the reference data from curated CSV files.

Both loads are strict: every line of the file is checked before anything is written, a
bad line fails the whole load, and the stored table then stays as it was. A good file
replaces the table in full, one row per data line, repeats kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.schemas import COUNTRY_CITY_CODE, COUNTRY_CITY_FILE, LAT_LON_INFO
from tripmart.sources.csv_files import read_csv_strict
from tripmart.sources.store import write_and_read


def load_city_dimension(spark: SparkSession, csv_path: str, table_path: str) -> DataFrame:
    """Loads the country and city dimension from its seven-column CSV file.

    The file's ``unused`` column is dropped; values are kept exactly and an empty field
    is NULL. Returns the stored dimension.
    """
    rows = read_csv_strict(spark, csv_path, COUNTRY_CITY_FILE)
    return write_and_read(rows.select(*COUNTRY_CITY_CODE.fieldNames()), table_path)


def load_locations(spark: SparkSession, csv_path: str, table_path: str) -> DataFrame:
    """Loads the weather-city coordinates (country, city, lat, lon) from CSV.

    A non-empty lat or lon that is not a number fails the load. Returns the stored table.
    """
    return write_and_read(read_csv_strict(spark, csv_path, LAT_LON_INFO), table_path)
