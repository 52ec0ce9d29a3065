"""File-drop ingestion: files arriving in a watched folder are parsed and appended to a Parquet table.

The stream's checkpoint records which files were taken and which output batches were committed, so a
job stopped at any point and started again with the same checkpoint neither loses nor repeats a
file. ``max_files_per_trigger`` bounds the work of one micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.plans import calls, weather
from quarry.streaming.devices import job_dirs, run_available


def _append(stream: DataFrame, sink: str, checkpoint: str) -> None:
    q = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(sink)
    )
    run_available(q)


def ingest_calls_csv(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    max_files_per_trigger: int = 1000,
    line_breaks: bool = True,
    **csv_options: str,
) -> DataFrame:
    """Header CSV exports of fire calls (declared schema, by position) appended as prepared calls.

    With ``line_breaks=False``, for exports without line breaks in their texts, many tasks share a large file.
    ``csv_options`` are those the files were written with, e.g. ``quarry.sources.files.FAITHFUL_CSV``.
    """
    raw = (
        spark.readStream.schema(calls.CALLS_SCHEMA)
        .options(header="true", multiLine=line_breaks, **csv_options)
        .option("maxFilesPerTrigger", str(max_files_per_trigger))
        .csv(source)
    )
    _append(calls.prepare(raw), sink, checkpoint)
    return spark.read.parquet(sink)


def ingest_weather_text(
    spark: SparkSession, source: str, sink: str, checkpoint: str, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Fixed-width record files (one line per record) appended as decoded weather rows."""
    lines = spark.readStream.option("maxFilesPerTrigger", str(max_files_per_trigger)).text(source)
    _append(weather.decode(lines), sink, checkpoint)
    return spark.read.parquet(sink)


# ---------------------------------------------------------------- jobs over a watched folder


def ingest_calls(spark: SparkSession, root: str, sink: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Append the dispatch exports that arrived in folder ``root`` since the last run with this checkpoint."""
    return ingest_calls_csv(spark, root, *job_dirs(spark, "ingest-calls", sink, checkpoint))


def ingest_weather(spark: SparkSession, root: str, sink: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Append the weather record files that arrived in folder ``root`` since the last run with this checkpoint."""
    return ingest_weather_text(spark, root, *job_dirs(spark, "ingest-weather", sink, checkpoint))
