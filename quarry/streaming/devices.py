"""Streaming jobs over the device feed: alerts, running country totals, event-time windows, and a
latest-state table per device.

Each job reads files arriving under a source path (Parquet or JSON Lines, declared schema), keeps
its progress in a checkpoint folder and writes to a sink folder. Running a job again with the same
checkpoint continues where it stopped: files already processed are not read again and files that
arrived meanwhile are processed once. ``run_available`` processes everything present and returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.operators.state import StateTable, file_system
from quarry.plans.devices import DEVICE_SCHEMA
from quarry.session import fresh_dir
from quarry.sources.tables import table_path

TABLE = "device_readings"
EPOCH_NTZ = "1970-01-01 00:00:00"


def read_feed(
    spark: SparkSession,
    source: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    name_glob: str | None = None,
) -> DataFrame:
    """The device feed as a stream of the files in folder ``source`` (only names matching
    ``name_glob`` if given), oldest first."""
    reader = spark.readStream.schema(DEVICE_SCHEMA).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    return reader.load(source)


def event_time(epoch_ms: str = "timestamp") -> F.Column:
    """Epoch milliseconds as an instant (``timestamp``), the type watermarks require. Windows over it
    are aligned on the epoch, so they are whole UTC minutes whatever the session time zone."""
    return F.timestamp_millis(F.col(epoch_ms))


def utc_wall_clock(instant: F.Column) -> F.Column:
    """An instant shown as a ``timestamp_ntz`` of the UTC wall clock (no session zone involved)."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.lit(EPOCH_NTZ).cast("timestamp_ntz"))


def run_available(query: StreamingQuery) -> None:
    """Wait until a query started with ``availableNow`` has processed its input, then surface errors."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------- alert stream


def low_battery_alerts(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    below: int = 20,
    fmt: str = "parquet",
    name_glob: str | None = None,
) -> DataFrame:
    """Append every reading with battery level under ``below`` to Parquet ``sink``; return the sink.

    The file sink commits each micro-batch with its batch id, so a restart never writes a batch twice.
    """
    alerts = read_feed(spark, source, fmt, name_glob=name_glob).where(F.col("battery_level") < below)
    q = (
        alerts.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(sink)
    )
    run_available(q)
    return spark.read.schema(DEVICE_SCHEMA).parquet(sink)


# ---------------------------------------------------------------- aggregations


def _keep_results(results: DataFrame, table: StateTable, checkpoint: str, schema: str) -> DataFrame:
    """Run an aggregation, merging the groups that each micro-batch changed into ``table``; return the table."""
    q = (
        results.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, _: table.replace(batch))
        .trigger(availableNow=True)
        .start()
    )
    run_available(q)
    state = table.read()
    return state if state is not None else table.spark.createDataFrame([], schema)


def country_co2_totals(
    spark: SparkSession, source: str, sink: str, checkpoint: str, fmt: str = "parquet", name_glob: str | None = None
) -> DataFrame:
    """Running readings and CO2 totals per cca3 over the whole stream, in checkpointed state."""
    totals = read_feed(spark, source, fmt, name_glob=name_glob).groupBy("cca3").agg(
        F.count(F.lit(1)).alias("n_readings"), F.sum("c02_level").alias("total_co2_emissions")
    )
    # One part: there are no more rows than countries.
    table = StateTable(spark, sink, ["cca3"], part=F.lit(0))
    return _keep_results(totals, table, checkpoint, "cca3 string, n_readings bigint, total_co2_emissions bigint")


def minute_windows(
    spark: SparkSession, source: str, sink: str, checkpoint: str, fmt: str = "parquet", name_glob: str | None = None
) -> DataFrame:
    """Readings and mean CO2 per cca3 in tumbling one-minute event-time windows (UTC), late rows
    included: every window stays open in the checkpointed state."""
    feed = read_feed(spark, source, fmt, name_glob=name_glob).withColumn("event_time", event_time())
    agg = feed.groupBy(F.window("event_time", "1 minute").alias("w"), "cca3").agg(
        F.count(F.lit(1)).alias("n_readings"), F.avg("c02_level").alias("avg_c02_level")
    )
    out = agg.select(
        utc_wall_clock(F.col("w.start")).alias("window_start"),
        utc_wall_clock(F.col("w.end")).alias("window_end"),
        "cca3",
        "n_readings",
        "avg_c02_level",
    )
    table = StateTable(spark, sink, ["window_start", "cca3"], part=F.to_date("window_start"))
    schema = "window_start timestamp_ntz, window_end timestamp_ntz, cca3 string, n_readings bigint, avg_c02_level double"
    return _keep_results(out, table, checkpoint, schema)


def watermarked_windows(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    delay: str = "10 minutes",
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    name_glob: str | None = None,
) -> DataFrame:
    """One-minute windows per cca3 that are emitted once the watermark (latest event time minus
    ``delay``) passes their end; readings arriving after that are dropped. As in every Spark
    stream, a micro-batch judges lateness by the watermark reached at the end of the batch before
    it. State for closed windows is released, so it stays bounded however long the stream runs."""
    feed = read_feed(spark, source, fmt, max_files_per_trigger, name_glob).withColumn("event_time", event_time())
    agg = (
        feed.withWatermark("event_time", delay)
        .groupBy(F.window("event_time", "1 minute").alias("w"), "cca3")
        .agg(F.count(F.lit(1)).alias("n_readings"), F.avg("c02_level").alias("avg_c02_level"))
    )
    out = agg.select(
        utc_wall_clock(F.col("w.start")).alias("window_start"),
        utc_wall_clock(F.col("w.end")).alias("window_end"),
        "cca3",
        "n_readings",
        "avg_c02_level",
    )
    q = (
        out.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(sink)
    )
    run_available(q)
    return spark.read.parquet(sink)


# ---------------------------------------------------------------- latest state per device


def latest_state(
    spark: SparkSession,
    source: str,
    state_root: str,
    checkpoint: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    name_glob: str | None = None,
    parts: int = 64,
) -> DataFrame:
    """Merge each micro-batch of readings into the per-device state table (latest timestamp wins);
    return the table, which is kept in ``parts`` parts."""
    table = StateTable(spark, state_root, ["device_id"], parts=parts)
    q = (
        read_feed(spark, source, fmt, max_files_per_trigger, name_glob)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, _: table.keep_latest(batch, "timestamp"))
        .trigger(availableNow=True)
        .start()
    )
    run_available(q)
    state = table.read()
    return state if state is not None else spark.createDataFrame([], DEVICE_SCHEMA)


# ---------------------------------------------------------------- silent devices


def _joined_up(stretches: DataFrame, limit_ms: int) -> DataFrame:
    """``device_id, stretches``: per device its stretches of readings, those at most the limit apart made one."""
    by_device = Window.partitionBy("device_id").orderBy("first", "last")
    gap = F.col("first") - F.max("last").over(by_device.rowsBetween(Window.unboundedPreceding, -1)) > limit_ms
    numbered = stretches.withColumn("_gap", F.coalesce(gap, F.lit(True)).cast("int")).withColumn("_no", F.sum("_gap").over(by_device))
    whole = numbered.groupBy("device_id", "_no").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    return whole.groupBy("device_id").agg(F.array_sort(F.collect_list(F.struct("first", "last"))).alias("stretches"))


def _silences(devices: DataFrame, limit_ms: int) -> DataFrame:
    """``device_id, last_seen, seen_again``: what lies between a device's stretches, and after its last if that is long ago."""
    now = devices.agg(F.max(F.element_at("stretches", -1)["last"])).first()[0]
    after = F.transform("stretches", lambda s, i: F.struct(s["last"].alias("last_seen"), F.get("stretches", i + 1)["first"].alias("seen_again")))
    found = devices.select("device_id", F.inline(after))
    return found.where(F.col("seen_again").isNotNull() | (F.lit(now) - F.col("last_seen") > limit_ms))


def silence_alerts(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    hours: float = 24,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    name_glob: str | None = None,
) -> DataFrame:
    """Keep a table of alerts, one for each time a device was silent for more than ``hours``; return it.

    An alert is there as soon as the latest reading of any device is that much later than the device's own, with NULL
    for ``seen_again``. Readings count by their time, however late they come: one that falls into a silence corrects its
    alert or withdraws it. Per device only the ends of its stretches of readings are kept, and a batch is first
    reduced to one stretch per device and limit's length. A batch that is run again changes nothing.
    """
    limit_ms = int(hours * 3_600_000)
    devices = StateTable(spark, f"{sink}/devices", ["device_id"])
    alerts = StateTable(spark, f"{sink}/alerts", ["device_id", "last_seen"])

    def update(batch: DataFrame, _: int) -> None:
        # Readings in the same slot are never more than the limit apart.
        slot = F.floor(F.col("timestamp") / limit_ms)
        new = batch.groupBy("device_id", slot).agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last")).select("device_id", "first", "last")
        known = devices.read()
        if known is not None:
            new = new.union(known.join(new.select("device_id").distinct(), "device_id", "left_semi").select("device_id", F.inline("stretches")))
        devices.replace(_joined_up(new, limit_ms))
        state = devices.read()
        if state is None:
            return
        now, before = _silences(state, limit_ms).withColumn("withdrawn", F.lit(False)), alerts.read()
        if before is not None:
            before = before.select(*now.columns)
            gone = before.join(now, ["device_id", "last_seen"], "left_anti").withColumn("withdrawn", F.lit(True))
            now = now.union(gone).exceptAll(before)
        alerts.replace(now)

    feed = read_feed(spark, source, fmt, max_files_per_trigger, name_glob).select("device_id", "timestamp")
    run_available(feed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(update).trigger(availableNow=True).start())
    raised = alerts.read()
    if raised is None:
        return spark.createDataFrame([], "device_id bigint, last_seen bigint, seen_again bigint")
    return raised.where("not withdrawn").select("device_id", "last_seen", "seen_again")


# ---------------------------------------------------------------- jobs over a folder of tables


def job_dirs(spark: SparkSession, purpose: str, sink: str | None, checkpoint: str | None) -> tuple[str, str]:
    """The sink and checkpoint given, with which a job goes on where it stopped, or new ones for a first run."""
    if (sink is None) != (checkpoint is None):
        raise ValueError("give both sink and checkpoint, or neither: they belong together")
    if sink and checkpoint:
        return sink, checkpoint
    base = fresh_dir(spark, purpose)
    return f"{base}/sink", f"{base}/checkpoint"


# The jobs below watch the device table: its own folder when the table is a folder of files, else
# the folder of tables, taking only the table's file.
FEED_GLOB = f"{TABLE}.parquet"


def feed_source(spark: SparkSession, root: str) -> tuple[str, str | None]:
    """Where the device table's files are: ``(folder, name filter)`` for a stream over them."""
    fs, path = file_system(spark, table_path(root, TABLE))
    if fs.exists(path) and fs.getFileStatus(path).isDirectory():
        return table_path(root, TABLE), None
    return root, FEED_GLOB


def devices_stream_low_battery(
    spark: SparkSession, root: str, below: int = 20, sink: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Append every reading with battery level under ``below`` to Parquet ``sink``; return the sink."""
    sink, checkpoint = job_dirs(spark, "devices-alerts", sink, checkpoint)
    source, glob = feed_source(spark, root)
    return low_battery_alerts(spark, source, sink, checkpoint, below, name_glob=glob)


def devices_stream_country_co2(
    spark: SparkSession, root: str, sink: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Running readings and CO2 totals per cca3 over the whole stream, in checkpointed state."""
    sink, checkpoint = job_dirs(spark, "devices-co2", sink, checkpoint)
    source, glob = feed_source(spark, root)
    return country_co2_totals(spark, source, sink, checkpoint, name_glob=glob)


def devices_stream_minute_windows(
    spark: SparkSession, root: str, sink: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Readings and mean CO2 per cca3 in tumbling one-minute event-time windows (UTC), late rows
    included: every window stays open in the checkpointed state.
    """
    sink, checkpoint = job_dirs(spark, "devices-windows", sink, checkpoint)
    source, glob = feed_source(spark, root)
    return minute_windows(spark, source, sink, checkpoint, name_glob=glob)


def devices_stream_watermarked_windows(
    spark: SparkSession, root: str, sink: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """One-minute windows per cca3 that are emitted once the watermark (latest event time minus
    ``delay``) passes their end; readings arriving after that are dropped. State for closed windows
    is released, so it stays bounded however long the stream runs.
    """
    sink, checkpoint = job_dirs(spark, "devices-watermarked", sink, checkpoint)
    source, glob = feed_source(spark, root)
    return watermarked_windows(spark, source, sink, checkpoint, name_glob=glob)


def devices_latest_state(
    spark: SparkSession, root: str, sink: str | None = None, checkpoint: str | None = None, parts: int = 64
) -> DataFrame:
    """Merge each micro-batch of readings into the per-device state table (latest timestamp wins);
    return the table, which is kept in ``parts`` parts.
    """
    sink, checkpoint = job_dirs(spark, "devices-state", sink, checkpoint)
    source, glob = feed_source(spark, root)
    return latest_state(spark, source, sink, checkpoint, name_glob=glob, parts=parts)


def devices_silence_alerts(
    spark: SparkSession, root: str, hours: float = 24, sink: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """One alert for each time a device stopped reporting, and when it came back."""
    sink, checkpoint = job_dirs(spark, "devices-silences", sink, checkpoint)
    source, glob = feed_source(spark, root)
    return silence_alerts(spark, source, sink, checkpoint, hours, name_glob=glob)
