"""Table schemas and JSON payload schemas.

Every table is read with a declared schema and bound by name, never by position. Payload
schemas name only the fields the jobs use, so ``from_json`` skips the rest of each
response while parsing.
"""

from __future__ import annotations

from pyspark.sql import types as T

# ---------------------------------------------------------------- landed responses

FLIGHT_PAGES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("offset", T.LongType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("run_ts", T.TimestampNTZType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
])

OFFER_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("destination", T.StringType()),
    T.StructField("departure_date", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("run_ts", T.TimestampNTZType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
])

RATE_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("run_ts", T.TimestampNTZType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
])

FORECAST_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("country", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("run_ts", T.TimestampNTZType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
])

CATALOG_PAGES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("offset", T.LongType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("run_ts", T.TimestampNTZType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
])

# ---------------------------------------------------------------- raw history tables

FLIGHT_INFO = T.StructType([
    T.StructField("flight_iata", T.StringType()),
    T.StructField("departure_sched_time", T.TimestampNTZType()),
    T.StructField("arrival_city", T.StringType()),
    T.StructField("arrival_airport", T.StringType()),
    T.StructField("departure_airport", T.StringType()),
    T.StructField("arrival_sched_time", T.TimestampNTZType()),
    T.StructField("created_date", T.StringType()),
])

FLIGHT_PRICE = T.StructType([
    T.StructField("flight_iata", T.StringType()),
    T.StructField("departure_sched_time", T.TimestampNTZType()),
    T.StructField("price", T.DecimalType(38, 0)),
    T.StructField("cabin", T.StringType()),
    T.StructField("created_date", T.StringType()),
])

EXCHANGE_RATE = T.StructType([
    T.StructField("exchange_date", T.DateType()),
    T.StructField("country", T.StringType()),
    T.StructField("exchange_rate", T.DoubleType()),
    T.StructField("currency_unit", T.StringType()),
    T.StructField("created_date", T.TimestampNTZType()),
])

WEATHER = T.StructType([
    T.StructField("weather_date", T.DateType()),
    T.StructField("country", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("weather_condition", T.StringType()),
    T.StructField("max_temp", T.DoubleType()),
    T.StructField("min_temp", T.DoubleType()),
    T.StructField("rain_amount", T.DoubleType()),
    T.StructField("created_date", T.TimestampNTZType()),
])

# Load metadata kept beside upserted rows so that later loads break ties the same way
# whether rows arrived in one batch or in many: rows without it were stored before any
# load by this library.
LOAD_META = T.StructType([
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("response_id", T.LongType()),
    T.StructField("pos", T.IntegerType()),
])

# ---------------------------------------------------------------- reference data

# The curated dimension in its file column order.
COUNTRY_CITY_FILE = T.StructType([
    T.StructField("country_code", T.StringType()),
    T.StructField("city_name", T.StringType()),
    T.StructField("city_code", T.StringType()),
    T.StructField("country_name", T.StringType()),
    T.StructField("unused", T.StringType()),
    T.StructField("weather_city", T.StringType()),
    T.StructField("country_kor", T.StringType()),
])

# The stored dimension, as the loader writes it.
COUNTRY_CITY_CODE = T.StructType([
    T.StructField("country_code", T.StringType()),
    T.StructField("city_code", T.StringType()),
    T.StructField("country_name", T.StringType()),
    T.StructField("city_name", T.StringType()),
    T.StructField("weather_city", T.StringType()),
    T.StructField("country_kor", T.StringType()),
])

LAT_LON_INFO = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
])

TABLES: dict[str, T.StructType] = {
    "flight_pages": FLIGHT_PAGES,
    "offer_responses": OFFER_RESPONSES,
    "rate_responses": RATE_RESPONSES,
    "forecast_responses": FORECAST_RESPONSES,
    "catalog_pages": CATALOG_PAGES,
    "flight_info": FLIGHT_INFO,
    "flight_price": FLIGHT_PRICE,
    "exchange_rate": EXCHANGE_RATE,
    "weather": WEATHER,
    "country_city_code": COUNTRY_CITY_FILE,
    "lat_lon_info": LAT_LON_INFO,
}

# ---------------------------------------------------------------- JSON payloads
# Elements of the payload arrays. All leaves are text, so that a value of another type never invalidates its row.

_STR = T.StringType()


def _struct(**fields: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(k, v) for k, v in fields.items()])


FLIGHT_ELEMENT = _struct(
    flight=_struct(iata=_STR),
    departure=_struct(airport=_STR, scheduled=_STR),
    arrival=_struct(iata=_STR, airport=_STR, scheduled=_STR),
)

OFFER_ELEMENT = _struct(
    itineraries=T.ArrayType(_struct(
        segments=T.ArrayType(_struct(
            carrierCode=_STR, number=_STR, departure=_struct(at=_STR))))),
    price=_struct(total=_STR),
    travelerPricings=T.ArrayType(_struct(
        price=_struct(total=_STR),
        fareDetailsBySegment=T.ArrayType(_struct(cabin=_STR)))),
)

RATE_QUOTES = T.ArrayType(_struct(cur_nm=_STR, deal_bas_r=_STR))

FORECAST_DAY = _struct(
    dt=_STR,
    weather=T.ArrayType(_struct(main=_STR)),
    temp=_struct(max=_STR, min=_STR),
    rain=_STR,
)

CATALOG_ELEMENT = _struct(
    airport_name=_STR, iata_code=_STR, city_iata_code=_STR, city_name=_STR,
    country_iso2=_STR, country_name=_STR, currency_name=_STR,
)
