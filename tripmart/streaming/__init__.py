"""Incremental loads of landed responses with Structured Streaming."""

from tripmart.streaming.folds import (
    run_stream,
    stream_fare_ingest,
    stream_flight_ingest,
    stream_rate_upsert,
    stream_weather_upsert,
)

__all__ = ["run_stream", "stream_fare_ingest", "stream_flight_ingest", "stream_rate_upsert",
           "stream_weather_upsert"]
