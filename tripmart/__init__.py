"""tripmart: travel-data marts on Apache Spark.

Flight schedules, fare searches, exchange-rate quotes and weather forecasts land as raw
web responses. tripmart turns them into deduplicated history tables, conforms their
differing country and city names through one shared dimension, and publishes daily
marts (priced flights, routes, destination weather, current rates).

Layout:

- ``functions``  column expressions (time text, tokens, numbers) used inside plans
- ``operators``  generic DataFrame operators (top-1 per key, anti-join loads, profiles,
  table contracts, alias expansion)
- ``sources``    landed payloads (pages, offers, quotes, forecasts, catalogs), CSV files
  and the table store
- ``plans``      the travel marts, loads and data-quality reports built from operators
- ``streaming``  incremental loads with Structured Streaming
- ``jobs``       entry points that read a folder of tables and run one job
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "jobs"]
