"""quarry: batch and streaming analytics jobs written on Spark's DataFrame and SQL APIs.

The package is organised by what each layer does:

* ``quarry.sources``   readers and writers: CSV, JSON, text, Parquet, JDBC, object stores, catalog.
* ``quarry.functions`` column expressions: text slicing, strict number/date parsing, fixed-width decoding.
* ``quarry.operators`` reusable DataFrame operators: grouped summaries, top-k, dedup, sketches,
  graph iterations, keyed state merges and models.
* ``quarry.plans``     the ready-made jobs per dataset (candy, trips, calls, devices, flights,
  staff, weather). Every job comes in two forms: a ``DataFrame -> DataFrame`` transform and a
  ``(spark, root)`` runner that loads the dataset's tables from a folder.
* ``quarry.streaming`` Structured Streaming jobs over files arriving in a folder.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
