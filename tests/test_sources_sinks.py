"""Readers and writers: round trips, codecs, headers, part files, schema modes, catalog and settings."""

from __future__ import annotations

import os

from quarry.plans import calls, devices, flights, trips, weather
from quarry.sources import files
from quarry.sources.catalog import catalog_columns, save_table, schema_report, table_profile
from quarry.sources.jdbc import JdbcConnection, partitioned_read_options
from quarry.sources.object_store import is_object_store, s3a_settings
from quarry.sources.tables import load


def _data_files(folder: str) -> list[str]:
    return sorted(f for f in os.listdir(folder) if f.startswith("part-"))


def _multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda row: [(v is not None, str(v)) for v in row])


def test_weather_export_writes_four_formats(spark, tiny, fresh):
    counts = {r.format: r.n_rows for r in weather.weather_export(spark, tiny, out=fresh).collect()}
    n = load(spark, tiny, weather.TABLE).count()
    assert counts == {"csv": n, "csv_lz4": n, "csv_single": n, "parquet": n}
    assert all(f.endswith(".csv.lz4") for f in _data_files(f"{fresh}/csv_lz4"))
    assert len(_data_files(f"{fresh}/csv_single")) == 1
    with open(os.path.join(fresh, "csv", _data_files(f"{fresh}/csv")[0])) as fh:
        assert fh.readline().startswith("WeatherStation,WBAN,ObservationDate")
    decoded = weather.weather_decode(spark, tiny)
    assert _multiset(spark.read.parquet(f"{fresh}/parquet")) == _multiset(decoded)


def test_weather_export_writes_without_a_shuffle(spark, tiny, fresh):
    tracker = spark.sparkContext.statusTracker()
    earlier = set(tracker.getJobIdsForGroup(None))
    weather.weather_export(spark, tiny, out=fresh)
    jobs = [tracker.getJobInfo(j) for j in set(tracker.getJobIdsForGroup(None)) - earlier]
    assert len(jobs) >= 4
    assert all(len(job.stageIds) == 1 for job in jobs)


def test_single_csv_file_from_stored_rows(spark, fresh):
    stored = files.sink_parquet(spark.range(1000).repartition(5), f"{fresh}/parquet")
    for rows, n in ((stored, 1000), (stored.where("id < 0"), 0)):
        back = files.sink_csv_single(rows, f"{fresh}/csv", stored=True)
        assert len(_data_files(f"{fresh}/csv")) == 1
        assert sorted(r.id for r in back.collect()) == list(range(n))


def test_flights_export_round_trips(spark, tiny, fresh):
    counts = {r.format: r.n_rows for r in flights.flights_export(spark, tiny, out=fresh).collect()}
    table = load(spark, tiny, flights.TABLE)
    n = table.count()
    assert counts == {"json": n, "json_lz4": n, "parquet": n}
    assert all(f.endswith(".json.lz4") for f in _data_files(f"{fresh}/json_lz4"))
    back = spark.read.schema(flights.FLIGHTS_SCHEMA).json(f"{fresh}/json_lz4")
    assert _multiset(back) == _multiset(table)


def test_snappy_csv_has_no_header(spark, tiny, fresh):
    salaries = load(spark, tiny, "salaries")
    back = files.sink_csv_snappy(salaries, fresh)
    assert all(f.endswith(".csv.snappy") for f in _data_files(fresh))
    assert back.count() == salaries.count()


def test_schema_modes_infer_struct_and_ddl(spark, tiny, fresh):
    table = load(spark, tiny, trips.TABLE)
    path = f"{fresh}/trips"
    table.write.option("header", "true").csv(path)
    modes = {r.mode: r for r in trips.schema_modes(spark, path).collect()}
    assert set(modes) == {"inferred", "struct", "ddl"}
    assert all(r.n_rows == table.count() and r.n_columns == 12 for r in modes.values())
    assert "tripduration:int" in modes["inferred"].schema
    assert modes["struct"].schema == modes["ddl"].schema
    as_text = files.scan_csv_strings(spark, path)
    assert dict(as_text.dtypes)["tripduration"] == "string"


def test_json_fields_bind_by_name_and_absent_fields_are_null(spark, fresh):
    with open(os.path.join(fresh, "feed.json"), "w") as fh:
        fh.write('{"device_id": 7, "cn": "X", "battery_level": 3}\n{"battery_level": 1, "device_id": 8}\n')
    rows = devices.read_devices_json(spark, fresh).orderBy("device_id").collect()
    assert [(r.device_id, r.cn, r.battery_level, r.temp) for r in rows] == [(7, "X", 3, None), (8, None, 1, None)]


def test_text_scan_keeps_values(spark, tiny, fresh):
    table = load(spark, tiny, flights.TABLE)
    table.write.option("header", "true").csv(f"{fresh}/flights")
    text = flights.read_flights_as_text(spark, f"{fresh}/flights")
    assert all(t == "string" for _, t in text.dtypes)
    assert _multiset(text.selectExpr("date", "CAST(delay AS INT)", "CAST(distance AS INT)", "origin", "destination")) == \
        _multiset(table)


def test_csv_line_reader_cuts_at_first_comma(spark, fresh):
    with open(os.path.join(fresh, "lines.txt"), "w") as fh:
        fh.write("no comma here\nfirst,second,third\n")
    assert [r._c0 for r in weather.read_lines_as_csv(spark, fresh).collect()] == ["no comma here", "first"]


def test_parquet_archive_keeps_types(spark, tiny, fresh):
    back = calls.calls_archive(spark, tiny, out=fresh)
    assert back.schema == calls.calls_prepare(spark, tiny).schema
    assert back.count() == load(spark, tiny, calls.TABLE).count()


def test_catalog_table_and_columns(spark, tiny):
    back = save_table(load(spark, tiny, "employees"), "employees_copy")
    assert back.count() == load(spark, tiny, "employees").count()
    cols = flights.flights_catalog_columns(spark, tiny)
    assert [tuple(r) for r in cols.collect()] == [
        ("date", "string", True),
        ("delay", "int", True),
        ("distance", "int", True),
        ("origin", "string", True),
        ("destination", "string", True),
    ]
    assert catalog_columns(spark, "employees_copy").count() == 6


def test_schema_report_and_profile(spark, tiny):
    employees = load(spark, tiny, "employees")
    report = [(r.column, r.type) for r in schema_report(employees).collect()]
    profile = table_profile(employees).collect()
    assert [(r.column, r.type) for r in profile] == report
    assert {r.n_rows for r in profile} == {employees.count()}


def test_bind_by_position_renames_and_casts(spark):
    df = spark.createDataFrame([("1", "x")], "a string, b string")
    from pyspark.sql.types import IntegerType, StringType, StructField, StructType

    bound = files.bind_by_position(df, StructType([StructField("n", IntegerType()), StructField("s", StringType())]))
    assert bound.dtypes == [("n", "int"), ("s", "string")]
    assert bound.collect()[0] == (1, "x")


def test_object_store_settings_carry_no_credentials():
    conf = s3a_settings("http://store.example:9000")  # a made-up endpoint
    assert conf["spark.hadoop.fs.s3a.path.style.access"] == "true"
    assert conf["spark.hadoop.fs.s3a.connection.ssl.enabled"] == "false"
    assert "EnvironmentVariableCredentialsProvider" in conf["spark.hadoop.fs.s3a.aws.credentials.provider"]
    assert not any("secret" in k.lower() or "access.key" in k.lower() for k in conf)
    assert is_object_store("s3a://bucket/key") and not is_object_store("file:///tmp/x")


def test_jdbc_options():
    opts = partitioned_read_options("employees", "emp_no", 10, 99, 4)
    assert opts["partitionColumn"] == "emp_no" and opts["numPartitions"] == "4"
    assert opts["lowerBound"] == "10" and opts["upperBound"] == "100"
    # made-up connection settings; nothing connects
    conn = JdbcConnection("jdbc:postgresql://db/x", user="u", password="p", properties={"fetchsize": "500"})
    assert conn.options() == {"url": "jdbc:postgresql://db/x", "fetchsize": "500", "user": "u", "password": "p"}


def test_title_query_quotes_its_literal():
    from quarry.plans.staff import title_rows_query

    assert title_rows_query("Senior Engineer").endswith("WHERE title = 'Senior Engineer'")
    assert title_rows_query("O'Brien's").endswith("WHERE title = 'O''Brien''s'")
    assert title_rows_query("a\\b").endswith("WHERE title = 'a\\b'")
    assert title_rows_query("a\\b", backslash_escapes=True).endswith("WHERE title = 'a\\\\b'")


def test_catalog_store_round_trip_keeps_current_database(spark, tiny, fresh):
    from quarry.sources.table_store import CatalogStore

    store = CatalogStore(spark, location=f"{fresh}/db")
    store.write(load(spark, tiny, "employees"), "staff_copy")
    before = spark.catalog.currentDatabase()
    assert store.query("SELECT count(*) AS n FROM staff_copy").first().n == load(spark, tiny, "employees").count()
    assert spark.catalog.currentDatabase() == before


def test_writeback_describes_every_written_table(spark, tiny):
    from quarry.plans import staff

    rows = staff.staff_writeback_describe(spark, tiny).collect()
    salaries = load(spark, tiny, "salaries").count()
    left = staff.title_status(load(spark, tiny, "titles")).where("employment_status = 'left'").count()
    by_table = {}
    for r in rows:
        by_table.setdefault(r.table_name, []).append((r.column, r.type, r.n_rows))
    assert set(by_table) == {"aces", "senior_engineers_left_table", "left_table", "left_tempview", "left_df"}
    assert by_table["aces"] == [
        ("emp_no", "bigint", min(10000, salaries)),
        ("salary", "int", min(10000, salaries)),
        ("from_date", "date", min(10000, salaries)),
        ("to_date", "date", min(10000, salaries)),
    ]
    for name in ("senior_engineers_left_table", "left_table", "left_tempview", "left_df"):
        assert [c for c, _, _ in by_table[name]] == ["emp_no", "title", "from_date", "to_date", "employment_status"]
        assert {n for _, _, n in by_table[name]} == {left}


def test_preview_returns_input_rows(spark, tiny):
    table = load(spark, tiny, devices.TABLE)
    rows = devices.devices_preview(spark, tiny).collect()
    assert len(rows) == 5
    everything = {tuple(r) for r in table.collect()}
    assert all(tuple(r) in everything for r in rows)
