"""The city catalog and the catalog extracts' distinct values and profiles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions import strip_breaks
from tripmart.operators import first_per_key, lookup_with_default
from tripmart.sources.catalog import AIRPORTS, CITIES, COUNTRIES

# Fields each catalog kind carries, as named in the catalog, with the flattened column
# holding them.
CATALOG_FIELDS: dict[str, tuple[tuple[str, str], ...]] = {
    AIRPORTS: (("country_name", "country_name"), ("airport_name", "name"), ("city_iata_code", "code")),
    CITIES: (("iata_code", "code"), ("city_name", "name"), ("country_iso2", "country_code")),
    COUNTRIES: (("country_iso2", "country_code"), ("country_name", "country_name"), ("currency_name", "currency")),
}


def city_catalog(entries: DataFrame) -> DataFrame:
    """(city_code, city_name, country_code, country_name, currency), one row per city code.

    Cities without a code are dropped and the first entry per code in (offset, pos)
    order counts. Country names lose CR and LF before the first entry per country code
    is kept (NULL counting as a code). A city whose country is not in the catalog gets
    '' for name and currency; a matched NULL currency stays NULL.
    """
    arrival = [F.col("offset"), F.col("pos")]
    cities = first_per_key(entries.where((F.col("kind") == CITIES) & F.col("code").isNotNull()), ["code"], arrival)
    cities = cities.select(F.col("code").alias("city_code"), F.col("name").alias("city_name"), "country_code")
    countries = entries.where(F.col("kind") == COUNTRIES).withColumn("country_name", strip_breaks(F.col("country_name")))
    countries = first_per_key(countries, ["country_code"], arrival).select("country_code", "country_name", "currency")
    return lookup_with_default(cities, countries, "country_code", ["country_name", "currency"], "")


def catalog_distincts(entries: DataFrame) -> DataFrame:
    """Distinct country names, airport names and city codes of the airport catalog.

    Country names lose CR and LF first and NULL is left out; the other two keep NULL as
    a value of its own.
    """
    airports = entries.where(F.col("kind") == AIRPORTS)
    names = airports.select(F.lit("country_name").alias("field"), strip_breaks(F.col("country_name")).alias("value"))
    names = names.where(F.col("value").isNotNull())
    airport_names = airports.select(F.lit("airport_name").alias("field"), F.col("name").alias("value"))
    codes = airports.select(F.lit("city_iata_code").alias("field"), F.col("code").alias("value"))
    return names.unionByName(airport_names).unionByName(codes).distinct()


def catalog_profile(entries: DataFrame) -> DataFrame:
    """Per kind and used field: elements, elements with the field NULL, distinct non-NULL values."""
    parts = []
    for kind, fields in CATALOG_FIELDS.items():
        rows = entries.where(F.col("kind") == kind)
        aggs = [F.count(F.lit(1)).alias("__n")]
        for i, (_, col) in enumerate(fields):
            aggs += [F.count(F.col(col)).alias(f"__nn{i}"), F.count_distinct(F.col(col)).alias(f"__nd{i}")]
        one = rows.agg(*aggs)
        stacked = F.array(*[
            F.struct(F.lit(kind).alias("kind"), F.lit(name).alias("field"), F.col("__n").alias("n_rows"),
                     (F.col("__n") - F.col(f"__nn{i}")).alias("n_null"), F.col(f"__nd{i}").alias("n_distinct"))
            for i, (name, _) in enumerate(fields)
        ])
        parts.append(one.select(F.inline(stacked)))
    return reduce(DataFrame.unionByName, parts)
