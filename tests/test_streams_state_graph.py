"""Streams stopped and restarted, keyed state merges, graph iterations and sketches."""

from __future__ import annotations

import collections
import datetime as dt
import os
import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators import graph
from quarry.operators.state import StateTable, latest_per_key
from quarry.plans import calls, devices, flights, trips, weather
from quarry.sources.tables import load
from quarry.streaming import devices as device_streams
from quarry.streaming import ingest


def _stage(df, staged: str, n_files: int) -> list[str]:
    df.repartition(n_files).write.parquet(staged)
    return sorted(f for f in os.listdir(staged) if f.startswith("part-"))


def _arrive(staged: str, watched: str, names: list[str]) -> None:
    os.makedirs(watched, exist_ok=True)
    for name in names:
        shutil.copy(os.path.join(staged, name), os.path.join(watched, name))


def _counter(df):
    return collections.Counter(tuple(r) for r in df.collect())


def test_alert_stream_restarts_without_loss_or_doubles(spark, tiny, fresh):
    table = load(spark, tiny, devices.TABLE)
    names = _stage(table, f"{fresh}/staged", 3)
    args = (f"{fresh}/in", f"{fresh}/out", f"{fresh}/ckpt")
    _arrive(f"{fresh}/staged", args[0], names[:2])
    device_streams.low_battery_alerts(spark, *args, below=5)
    _arrive(f"{fresh}/staged", args[0], names[2:])
    device_streams.low_battery_alerts(spark, *args, below=5)
    got = spark.read.parquet(args[1])
    assert _counter(got) == _counter(devices.low_battery(table, 5))


def test_running_totals_survive_restart(spark, tiny, fresh):
    table = load(spark, tiny, devices.TABLE)
    names = _stage(table, f"{fresh}/staged", 3)
    args = (f"{fresh}/in", f"{fresh}/out", f"{fresh}/ckpt")
    _arrive(f"{fresh}/staged", args[0], names[:1])
    device_streams.country_co2_totals(spark, *args)
    _arrive(f"{fresh}/staged", args[0], names[1:])
    got = device_streams.country_co2_totals(spark, *args)
    want = table.groupBy("cca3").agg(F.count(F.lit(1)).alias("n_readings"), F.sum("c02_level").alias("total_co2_emissions"))
    assert _counter(got) == _counter(want)


def test_minute_windows_match_batch(spark, tiny, fresh):
    table = load(spark, tiny, devices.TABLE)
    _stage(table, f"{fresh}/in", 2)
    got = device_streams.minute_windows(spark, f"{fresh}/in", f"{fresh}/out", f"{fresh}/ckpt")
    assert dict(got.dtypes)["window_start"] == "timestamp_ntz"
    want = collections.Counter()
    for r in table.select("timestamp", "cca3").collect():
        start = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=r.timestamp - r.timestamp % 60000)
        want[(start, start + dt.timedelta(minutes=1), r.cca3)] += 1
    assert {(r.window_start, r.window_end, r.cca3): r.n_readings for r in got.collect()} == dict(want)


def test_watermarked_windows_are_subset_of_complete_windows(spark, tiny, fresh):
    table = load(spark, tiny, devices.TABLE)
    _stage(table, f"{fresh}/in", 3)
    got = device_streams.watermarked_windows(spark, f"{fresh}/in", f"{fresh}/out", f"{fresh}/ckpt", max_files_per_trigger=1)
    full = device_streams.minute_windows(spark, f"{fresh}/in", f"{fresh}/out2", f"{fresh}/ckpt2")
    keys = full.select("window_start", "cca3")
    assert got.join(keys, ["window_start", "cca3"], "left_anti").count() == 0
    # a closed window never counts more readings than the full stream saw
    joined = got.alias("g").join(full.alias("f"), ["window_start", "cca3"])
    assert joined.where(F.col("g.n_readings") > F.col("f.n_readings")).count() == 0


def test_latest_state_is_idempotent(spark, tiny, fresh):
    table = load(spark, tiny, devices.TABLE)
    state = StateTable(spark, f"{fresh}/state", ["device_id"])
    parts = table.randomSplit([0.5, 0.5], seed=7)
    state.keep_latest(parts[0], "timestamp")
    state.keep_latest(parts[1], "timestamp")
    first = _counter(state.read())
    state.keep_latest(parts[0], "timestamp")
    assert _counter(state.read()) == first
    want = latest_per_key(table, ["device_id"], "timestamp")
    assert first == _counter(want)
    latest_ts = table.groupBy("device_id").agg(F.max("timestamp").alias("t"))
    assert state.read().join(latest_ts, "device_id").where(F.col("t") != F.col("timestamp")).count() == 0


def test_small_batch_leaves_other_parts_alone_and_old_ones_go(spark, fresh):
    state = StateTable(spark, f"{fresh}/state", ["k"])
    state.keep_latest(spark.range(200).select(F.col("id").alias("k"), F.lit(0).alias("t")), "t")
    before = state.parts()
    for t in range(1, 4):
        state.keep_latest(spark.createDataFrame([(7, t)], "k long, t int"), "t")
    after = state.parts()
    changed = [p for p in before if before[p] != after[p]]
    assert len(before) > 32 and len(changed) == 1
    assert not os.path.exists(before[changed[0]])
    versions = [v for v in os.listdir(f"{fresh}/state") if os.path.exists(f"{fresh}/state/{v}/{changed[0]}")]
    assert len(versions) == 2  # the newest and the one before, for readers that started earlier
    assert {r.k: r.t for r in state.read().collect()} == {k: 3 if k == 7 else 0 for k in range(200)}


def test_new_checkpoint_on_an_old_state_table_loses_nothing(spark, tiny, fresh):
    table = load(spark, tiny, devices.TABLE)
    newest = table.agg(F.max("timestamp")).first()[0]
    for i in range(2):
        table.write.mode("append").parquet(f"{fresh}/first")
        device_streams.latest_state(spark, f"{fresh}/first", f"{fresh}/state", f"{fresh}/one")
    table.limit(1).withColumn("timestamp", F.lit(newest + 1)).write.parquet(f"{fresh}/second")
    got = device_streams.latest_state(spark, f"{fresh}/second", f"{fresh}/state", f"{fresh}/two")
    assert got.where(F.col("timestamp") == newest + 1).count() == 1
    assert got.count() == table.select("device_id").distinct().count()


def test_jobs_go_on_from_their_checkpoint(spark, tiny, fresh):
    table = load(spark, tiny, devices.TABLE)
    folder, where = f"{fresh}/tables", {"sink": f"{fresh}/sink", "checkpoint": f"{fresh}/ckpt"}
    for parity in (0, 1):
        table.where(F.col("device_id") % 2 == parity).write.mode("append").parquet(f"{folder}/{devices.TABLE}.parquet")
        got = device_streams.devices_stream_country_co2(spark, folder, **where)
    want = table.groupBy("cca3").agg(F.count(F.lit(1)), F.sum("c02_level"))
    assert _counter(got) == _counter(want)
    with pytest.raises(ValueError, match="both sink and checkpoint"):
        device_streams.devices_stream_low_battery(spark, folder, sink=f"{fresh}/other")


def test_latest_state_stream(spark, tiny, fresh):
    table = load(spark, tiny, devices.TABLE)
    _stage(table, f"{fresh}/in", 3)
    got = device_streams.latest_state(spark, f"{fresh}/in", f"{fresh}/state", f"{fresh}/ckpt", max_files_per_trigger=1)
    assert got.count() == table.select("device_id").distinct().count()
    assert _counter(got) == _counter(latest_per_key(table, ["device_id"], "timestamp"))


def test_file_drop_ingest_restart(spark, tiny, fresh):
    raw = load(spark, tiny, calls.TABLE)
    raw.repartition(4).write.option("header", "true").option("ignoreLeadingWhiteSpace", "false").option(
        "ignoreTrailingWhiteSpace", "false"
    ).csv(f"{fresh}/staged")
    names = sorted(f for f in os.listdir(f"{fresh}/staged") if f.startswith("part-"))
    args = (f"{fresh}/in", f"{fresh}/table", f"{fresh}/ckpt")
    _arrive(f"{fresh}/staged", args[0], names[:2])
    ingest.ingest_calls_csv(spark, *args)
    _arrive(f"{fresh}/staged", args[0], names[2:])
    got = ingest.ingest_calls_csv(spark, *args)
    want = calls.calls_prepare(spark, tiny)
    assert got.count() == want.count()
    assert _counter(got.select("RowID", "CallDate", "Year")) == _counter(want.select("RowID", "CallDate", "Year"))


def test_weather_ingest_matches_decode(spark, tiny, fresh):
    load(spark, tiny, weather.TABLE).select("value").repartition(3).write.text(f"{fresh}/in")
    got = ingest.ingest_weather_text(spark, f"{fresh}/in", f"{fresh}/table", f"{fresh}/ckpt")
    assert _counter(got) == _counter(weather.weather_decode(spark, tiny))


def _numpy_pagerank(nodes, links, d=0.85):
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = collections.defaultdict(list)
    for s, t in links:
        out[s].append(t)
    pr = np.full(n, 1.0 / n)
    for _ in range(1000):
        new = np.full(n, (1 - d) / n)
        dangling = sum(pr[idx[v]] for v in nodes if not out[v])
        new += d * dangling / n
        for s, targets in out.items():
            for t in targets:
                new[idx[t]] += d * pr[idx[s]] / len(targets)
        if np.abs(new - pr).sum() < 1e-14:
            pr = new
            break
        pr = new
    return {v: pr[idx[v]] for v in nodes}


def test_pagerank_matches_power_iteration(spark):
    edges = [("A", "B"), ("A", "C"), ("B", "C"), ("C", "A"), ("D", "C"), ("E", "E"), ("B", "B"), ("C", "F"), ("A", "B")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.pagerank for r in graph.pagerank(df).collect()}
    nodes = sorted({n for e in edges for n in e})
    links = sorted({e for e in edges if e[0] != e[1]})
    want = _numpy_pagerank(nodes, links)
    assert set(got) == set(want)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)
    for k in want:
        assert got[k] == pytest.approx(want[k], abs=1e-8)


def test_pagerank_on_routes(spark, tiny):
    routes = flights.routes(load(spark, tiny, flights.TABLE)).collect()
    got = {r.airport: r.pagerank for r in flights.flights_airport_pagerank(spark, tiny).collect()}
    nodes = sorted({r.src for r in routes} | {r.dst for r in routes})
    want = _numpy_pagerank(nodes, sorted({(r.src, r.dst) for r in routes if r.src != r.dst}))
    for k in want:
        assert got[k] == pytest.approx(want[k], abs=1e-8)


def test_hops_match_breadth_first_search(spark):
    edges = [("S", "A"), ("A", "B"), ("B", "C"), ("S", "C"), ("C", "D"), ("X", "S"), ("D", "D")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.hops for r in graph.hops_from(df, "S").collect()}
    assert got == {"S": 0, "A": 1, "C": 1, "B": 2, "D": 2}


def test_approximate_distinct_within_bounds(spark, sf001):
    table = load(spark, sf001, trips.TABLE)
    approx = {r.from_station_id: r.approx_bikes for r in trips.distinct_bikes(table).collect()}
    exact = {r.from_station_id: r.n for r in table.groupBy("from_station_id").agg(F.countDistinct("bikeid").alias("n")).collect()}
    assert set(approx) == set(exact)
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.15 * n


def test_approximate_quantiles_within_rank_bounds(spark, sf001):
    table = load(spark, sf001, flights.TABLE)
    got = {r.origin: r for r in flights.delay_quantiles(table).collect()}
    delays = collections.defaultdict(list)
    for r in table.select("origin", "delay").collect():
        if r.delay is not None:
            delays[r.origin].append(r.delay)
    for origin, values in delays.items():
        values.sort()
        n = len(values)
        row = got[origin]
        assert row.n_delays == n
        for p, v in ((0.5, row.p50_delay), (0.9, row.p90_delay)):
            lo = values.index(v)
            hi = n - values[::-1].index(v)
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n


def test_temperature_quantiles_within_rank_bounds(spark, sf001):
    decoded = weather.weather_decode(spark, sf001)
    got = {r.Month: r for r in weather.temperature_quantiles(decoded).collect()}
    temps = collections.defaultdict(list)
    for r in decoded.where(F.col("ObservationDate").isNotNull()).select(F.month("ObservationDate").alias("m"), "AirTemperature").collect():
        month_values = temps[r.m]  # every dated month gets a row, even without a valid reading
        if r.AirTemperature is not None and -90 <= r.AirTemperature <= 60:
            month_values.append(r.AirTemperature)
    assert set(got) == set(temps)
    for month, values in temps.items():
        values.sort()
        n = len(values)
        row = got[month]
        assert row.n_obs == n
        for p, v in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            lo = values.index(v)
            hi = n - values[::-1].index(v)
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n


def _within_rank(values, v, p, n):
    lo = values.index(v)
    hi = n - values[::-1].index(v)
    return lo - 0.01 * n <= p * n <= hi + 0.01 * n


def test_call_delay_quantiles_within_rank_bounds(spark, odd):
    raw = calls.raw_calls(spark, odd)
    got = {r.CallType: r for r in calls.delay_quantiles(raw).collect()}
    delays = collections.defaultdict(list)
    for r in raw.select("CallType", "Delay").collect():
        bucket = delays[r.CallType]  # every call type gets a row, even without a delay
        if r.Delay is not None:
            bucket.append(r.Delay)
    assert set(got) == set(delays)
    for call_type, values in delays.items():
        values.sort()
        row = got[call_type]
        assert row.n_delays == len(values)
        if not values:
            assert row.p50_delay is None and row.p90_delay is None
            continue
        assert _within_rank(values, row.p50_delay, 0.5, len(values))
        assert _within_rank(values, row.p90_delay, 0.9, len(values))


@pytest.mark.parametrize(
    "job, table, key, value",
    [
        (calls.calls_distinct_calls_approx, calls.TABLE, "Neighborhood", "CallNumber"),
        (devices.devices_distinct_approx, devices.TABLE, "cca3", "device_id"),
    ],
)
def test_distinct_estimates_within_fifteen_percent(spark, odd, job, table, key, value):
    out = job(spark, odd)
    estimate_col = [c for c in out.columns if c != key][0]
    approx = {r[key]: r[estimate_col] for r in out.collect()}
    exact = {
        r[key]: r["n"]
        for r in load(spark, odd, table).groupBy(key).agg(F.countDistinct(value).alias("n")).collect()
    }
    assert set(approx) == set(exact)
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.15 * n


def test_unit_type_delay_quantiles_within_rank_bounds(spark, odd):
    prepared = calls.calls_prepare(spark, odd)
    got = {(r.UnitType, r.Year): r for r in calls.response_by_unit_type(prepared).collect()}
    delays = collections.defaultdict(list)
    for r in prepared.where(F.col("Year").isNotNull()).select("UnitType", "Year", "Delay").collect():
        bucket = delays[(r.UnitType, r.Year)]
        if r.Delay is not None:
            bucket.append(r.Delay)
    assert set(got) == set(delays)
    for key, values in delays.items():
        values.sort()
        row = got[key]
        assert row.n_delays == len(values)
        if values:
            assert _within_rank(values, row.p50_delay, 0.5, len(values))
            assert _within_rank(values, row.p90_delay, 0.9, len(values))


def test_watermark_drops_readings_older_than_ten_minutes(spark, fresh):
    schema = devices.DEVICE_SCHEMA
    base = {f.name: None for f in schema.fields}
    minute = 60_000
    start = 1_772_323_200_000  # made-up readings from 2026-03-01 00:00 UTC

    def reading(device, offset_minutes):
        row = {**base, "device_id": device, "cca3": "AAA", "c02_level": 1000, "timestamp": start + offset_minutes * minute}
        return tuple(row[f.name] for f in schema.fields)

    on_time = [reading(i, m) for i, m in enumerate(range(0, 31))]
    later = [reading(50, 31)]
    late = [reading(100, 1), reading(101, 25)]
    # three files, one micro-batch each: the late readings come two batches after minute 30
    spark.createDataFrame(on_time, schema).coalesce(1).write.parquet(f"{fresh}/in/a")
    spark.createDataFrame(later, schema).coalesce(1).write.parquet(f"{fresh}/in/b")
    spark.createDataFrame(late, schema).coalesce(1).write.parquet(f"{fresh}/in/c")
    got = device_streams.watermarked_windows(
        spark, f"{fresh}/in/*", f"{fresh}/out", f"{fresh}/ckpt", max_files_per_trigger=1
    )
    counts = {r.window_start.minute: r.n_readings for r in got.collect()}
    # minute 1 had closed (watermark 20) when its late reading came: that reading is dropped
    assert counts[1] == 1
    # only windows ending at or before the final watermark (minute 21) are emitted
    assert sorted(counts) == list(range(0, 21))
    assert all(n == 1 for n in counts.values())


def test_alert_stream_over_json_lines(spark, tiny, fresh):
    table = load(spark, tiny, devices.TABLE)
    table.repartition(2).write.json(f"{fresh}/in")
    got = device_streams.low_battery_alerts(spark, f"{fresh}/in", f"{fresh}/out", f"{fresh}/ckpt", below=4, fmt="json")
    assert _counter(got) == _counter(devices.low_battery(table, 4))


def test_device_streams_read_a_table_stored_as_a_folder(spark, tiny, fresh):
    table = load(spark, tiny, devices.TABLE)
    table.repartition(3).write.parquet(f"{fresh}/tables/{devices.TABLE}.parquet")
    got = device_streams.devices_stream_low_battery(spark, f"{fresh}/tables", below=5)
    assert _counter(got) == _counter(devices.low_battery(table, 5))
    state = device_streams.devices_latest_state(spark, f"{fresh}/tables")
    assert state.count() == table.select("device_id").distinct().count()
