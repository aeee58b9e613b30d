"""The airport, city and country catalogs, walked by offset like the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators import first_per_key
from tripmart.schemas import CATALOG_ELEMENT
from tripmart.sources.payloads import with_items

AIRPORTS, CITIES, COUNTRIES = "airports", "cities", "countries"


def usable_catalog_pages(pages: DataFrame) -> DataFrame:
    """The page that counts per (kind, offset): the usable attempt with the latest fetched_at.

    Usable: status 200 and a body with a ``data`` array; ties go to the greater
    response_id, and pages whose offset is at least ``pagination.total`` are ignored.
    """
    total = F.get_json_object("body", "$.pagination.total").try_cast("long")
    parsed = with_items(pages.withColumn("total", total), "data", CATALOG_ELEMENT)
    usable = parsed.where((F.col("status") == 200) & F.col("items").isNotNull())
    chosen = first_per_key(usable, ["kind", "offset"], [F.col("fetched_at").desc(), F.col("response_id").desc()])
    within = F.coalesce(F.col("offset") < F.col("total"), F.lit(True))
    return chosen.where(within).select("kind", "offset", F.col("items").alias("data"))


def flatten_catalog(pages: DataFrame) -> DataFrame:
    """One row per catalog element: kind, offset, pos and the fields the jobs use.

    airports give (city_iata_code, airport_name, country_iso2, country_name, NULL),
    cities (iata_code, city_name, country_iso2, NULL, NULL) and countries
    (NULL, NULL, country_iso2, country_name, currency_name) as
    (code, name, country_code, country_name, currency). Values are kept exactly.
    """
    rows = usable_catalog_pages(pages).select("kind", "offset", F.posexplode("data").alias("pos", "e"))
    kind = F.col("kind")
    null = F.lit(None).cast("string")
    e = F.col("e")
    return rows.select(
        "kind", "offset", "pos",
        F.when(kind == AIRPORTS, e.city_iata_code).when(kind == CITIES, e.iata_code).otherwise(null).alias("code"),
        F.when(kind == AIRPORTS, e.airport_name).when(kind == CITIES, e.city_name).otherwise(null).alias("name"),
        e.country_iso2.alias("country_code"),
        F.when(kind.isin(AIRPORTS, COUNTRIES), e.country_name).otherwise(null).alias("country_name"),
        F.when(kind == COUNTRIES, e.currency_name).otherwise(null).alias("currency"),
    )
