"""Catalog jobs: flattening the airport, city and country catalogs and building the city catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.jobs import run_store, table
from tripmart.plans import catalog
from tripmart.sources.catalog import flatten_catalog as flatten_catalog_pages
from tripmart.sources.csv_files import write_csv


def flatten_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per catalog entry of the pages that count."""
    return flatten_catalog_pages(table(spark, data_dir, "catalog_pages"))


def city_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Builds the city catalog and exports it as CSV with a header; returns its rows."""
    rows = catalog.city_catalog(flatten_catalog_pages(table(spark, data_dir, "catalog_pages")))
    write_csv(rows, run_store(spark, "city_catalog").path("export/city_catalog"))
    return rows


def catalog_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct country names, airport names and city codes of the airport catalog."""
    return catalog.catalog_distincts(flatten_catalog_pages(table(spark, data_dir, "catalog_pages")))


def catalog_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row, NULL and distinct counts of every used field of each catalog."""
    return catalog.catalog_profile(flatten_catalog_pages(table(spark, data_dir, "catalog_pages")))
