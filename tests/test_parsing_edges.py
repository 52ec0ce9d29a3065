"""Hand-built rows for the awkward cases: malformed text, boundaries, ties, NULLs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from quarry.functions.fixed_width import decode_fixed_width
from quarry.functions.parsing import hour_of_12h_clock, month_day_text, month_day_time, parse_date, parse_int
from quarry.plans import calls, devices, flights, staff, weather
from quarry.sources.table_store import CatalogStore


def weather_line(date="19501231", hour="1400", temp="-0050", tail=""):
    """A made-up 105-character record with the given date, hour and temperature slices."""
    chars = ["0"] * 105
    chars[4:10] = "123456"
    chars[10:15] = "94910"
    chars[15:23] = date
    chars[23:27] = hour
    chars[28:34] = "+42550"
    chars[34:41] = "-092400"
    chars[46:51] = "+0265"
    chars[87:92] = temp
    chars[92] = "4"
    chars[93:98] = "-0078"
    return "".join(chars) + tail


def test_decode_handles_short_lines_letters_and_bad_dates(spark):
    lines = spark.createDataFrame(
        [
            (weather_line(),),
            (weather_line(date="19501331"),),  # month 13
            (weather_line(date="19500230"),),  # 30 February
            (weather_line(hour="14A0"),),  # letter in a number
            (weather_line(temp="+9999"),),  # placeholder
            (weather_line()[:60],),  # cut short
            (weather_line(tail=",more,commas"),),  # commas in the additional part
        ],
        "value string",
    )
    rows = weather.decode(lines).collect()
    assert len(rows) == 7
    first = rows[0]
    assert first.ObservationDate == dt.date(1950, 12, 31)
    assert first.ObservationHour == 1400
    assert first.Latitude == pytest.approx(42.55)
    assert first.Longitude == pytest.approx(-92.4)
    assert first.Elevation == 265
    assert first.AirTemperature == pytest.approx(-5.0)
    assert first.DewPoint == pytest.approx(-78.0)
    assert rows[1].ObservationDate is None and rows[2].ObservationDate is None
    assert rows[3].ObservationHour is None
    assert rows[4].AirTemperature == pytest.approx(999.9)
    short = rows[5]
    assert short.WeatherStation == "123456" and short.Elevation == 265
    assert short.AirTemperature is None and short.APQualityCode is None
    assert rows[6].AirTemperature == pytest.approx(-5.0)


def test_monthly_means_keep_placeholders_and_spread_needs_two_years(spark):
    lines = spark.createDataFrame(
        [
            (weather_line(date="19500115", temp="+0100"),),
            (weather_line(date="19500120", temp="+9999"),),
            (weather_line(date="19510110", temp="+0300"),),
            (weather_line(date="19500210", temp="+0050"),),
        ],
        "value string",
    )
    decoded = weather.decode(lines)
    monthly = {(r.Year, r.Month): r.AvgTemperature for r in weather.monthly_means(decoded).collect()}
    assert monthly[(1950, 1)] == pytest.approx((10.0 + 999.9) / 2)
    spread = {r.Month: r.StddevTemperature for r in weather.monthly_spread(weather.monthly_means(decoded)).collect()}
    assert spread[2] is None
    valid = weather.monthly_means(weather.valid_temperatures(decoded))
    spread_valid = {r.Month: r.StddevTemperature for r in weather.monthly_spread(valid).collect()}
    assert spread_valid[1] == pytest.approx(((10.0 - 20.0) ** 2 * 2) ** 0.5)


def test_strict_dates_and_iso_weeks(spark):
    # made-up dates, the malformed ones deliberately so
    df = spark.createDataFrame(
        [
            ("01/01/2018",), ("12/31/2018",), ("2018-03-04",), ("13/45/2018",),
            ("02/30/2017",), ("N/A",), ("",), ("2/3/2018",),
        ],
        "CallDate string",
    )
    rows = df.select(parse_date("CallDate").alias("d"), F.weekofyear(parse_date("CallDate")).alias("w")).collect()
    assert rows[0].d == dt.date(2018, 1, 1) and rows[0].w == 1
    assert rows[1].d == dt.date(2018, 12, 31) and rows[1].w == 1
    assert all(r.d is None for r in rows[2:])


def test_parse_int_takes_signs_and_zeros_only(spark):
    df = spark.createDataFrame([("+0265",), ("-0050",), ("12A",), ("",), ("1.5",), ("NaN",)], "s string")
    assert [r.v for r in df.select(parse_int("s").alias("v")).collect()] == [265, -50, None, None, None, None]


def test_twelve_hour_clock(spark):
    # made-up availability times, one deliberately unreadable
    df = spark.createDataFrame(
        [("01/05/2018 12:15:00 AM",), ("01/05/2018 12:15:00 PM",), ("01/05/2018 01:40:21 PM",), ("bad",), (None,)],
        "t string",
    )
    assert [r.h for r in df.select(hour_of_12h_clock("t").alias("h")).collect()] == [0, 12, 13, None, None]


def test_month_day_times(spark):
    df = spark.createDataFrame([("03151420",), ("02291200",), ("02282460",), ("0315",)], "date string")
    shown = [r.s for r in df.select(month_day_text("date").alias("s")).collect()]
    assert shown == ["03-15 14:20", None, None, None]
    typed = [r.t for r in df.select(month_day_time("date", 2000).alias("t")).collect()]
    assert typed[:2] == [dt.datetime(2000, 3, 15, 14, 20), dt.datetime(2000, 2, 29, 12, 0)]
    assert typed[2:] == [None, None]


def test_flights_numeric_order_and_inclusive_window(spark):
    rows = [
        ("02282359", 5, 999, "ORD", "SFO"),
        ("03010000", 5, 1000, "ORD", "SFO"),
        ("03152359", 5, 1001, "ORD", "JFK"),
        ("03160000", 5, 1001, "ORD", "JFK"),
    ]
    df = spark.createDataFrame(rows, "date string, delay int, distance int, origin string, destination string")
    top = [r.distance for r in flights.long_haul(df, above=500, k=3).collect()]
    assert top == [1001, 1001, 1000]
    assert flights.long_haul(df, 500, 3).collect() == flights.long_haul_sql(df, 500, 3).collect()
    window = sorted(r.date for r in flights.in_window(df).collect())
    assert window == ["03010000", "03152359"]


def test_corr_drops_undefined_groups(spark):
    rows = [
        ("single", 94110, 1),
        ("constant", 94110, 1),
        ("constant", 94110, 2),
        ("ok", 94110, 1),
        ("ok", 94111, 2),
        ("ok", 94112, 4),
        ("ok", None, 3),
        ("ok", 94113, None),
    ]
    schema = calls.CALLS_SCHEMA
    full = [
        tuple({"Neighborhood": n, "Zipcode": z, "NumAlarms": a}.get(f.name) for f in schema.fields) for n, z, a in rows
    ]
    df = spark.createDataFrame(full, schema)
    out = {r.Neighborhood: r.Zipcode_NumAlarms_Correlation for r in calls.zip_alarm_corr(df).collect()}
    assert set(out) == {"ok"}
    assert out["ok"] == pytest.approx(0.9819805060619657)


def test_threshold_is_strict_and_nulls_never_qualify(spark):
    schema = devices.DEVICE_SCHEMA
    base = {f.name: None for f in schema.fields}
    rows = [
        tuple({**base, "device_id": i, "battery_level": lvl}[f.name] for f in schema.fields)
        for i, lvl in enumerate([2, 3, None])
    ]
    df = spark.createDataFrame(rows, schema)
    assert [r.battery_level for r in devices.low_battery(df, below=3).collect()] == [2]


def test_country_averages_round_half_up_on_decimal_text(spark):
    schema = devices.DEVICE_SCHEMA
    base = {f.name: None for f in schema.fields}
    rows = [
        tuple({**base, "device_id": i, "cn": "A", "humidity": 2 if i == 0 else 1, "temp": 1, "c02_level": 800}[f.name]
              for f in schema.fields)
        for i in range(200)
    ]
    out = devices.country_averages(spark.createDataFrame(rows, schema)).collect()
    assert out[0].avg_humidity == 1.01


def test_title_status_null_end_is_left_and_create_only_write_fails(spark, fresh):
    # made-up title periods
    rows = [
        (1, "Senior Engineer", dt.date(2000, 1, 1), dt.date(9999, 1, 1)),
        (2, "Senior Engineer", dt.date(2000, 1, 1), None),
        (3, "Senior Engineer", dt.date(2000, 1, 1), dt.date(2001, 1, 1)),
        (4, "Engineer", dt.date(2000, 1, 1), dt.date(2001, 1, 1)),
    ]
    titles = spark.createDataFrame(rows, "emp_no bigint, title string, from_date date, to_date date")
    status = staff.title_status(titles)
    got = {r.emp_no: r.employment_status for r in status.collect()}
    assert got == {1: "current", 2: "left", 3: "left"}
    store = CatalogStore(spark, location=f"{fresh}/tables")
    left = staff.publish_leavers(status, store)
    assert sorted(r.emp_no for r in left.collect()) == [2, 3]
    with pytest.raises(AnalysisException):
        store.write(status, "left_df", mode="errorifexists")
    assert store.read("left_df").count() == 2


def test_current_salary_pairs_without_building_them(spark):
    # made-up employees, titles and salaries
    open_end = dt.date(9999, 1, 1)
    titles = spark.createDataFrame(
        [
            (1, "A", dt.date(2000, 1, 1), open_end),
            (1, "B", dt.date(2001, 1, 1), open_end),
            (2, "A", dt.date(2000, 1, 1), open_end),
        ],
        "emp_no bigint, title string, from_date date, to_date date",
    )
    salaries = spark.createDataFrame(
        [(1, 100, dt.date(2000, 1, 1), open_end), (1, 200, dt.date(2001, 1, 1), open_end), (2, 400, dt.date(2000, 1, 1), open_end),
         (3, 999, dt.date(2000, 1, 1), open_end)],
        "emp_no bigint, salary int, from_date date, to_date date",
    )
    out = {r.title: (r.n_employees, r.avg_salary) for r in staff.current_salary_by_title(titles, salaries).collect()}
    assert out == {"A": (2, pytest.approx((100 + 200 + 400) / 3)), "B": (1, pytest.approx(150.0))}


def test_fixed_width_layout_is_positional(spark):
    lines = spark.createDataFrame([("abcdefghij",)], "value string")
    from quarry.functions.fixed_width import Field

    layout = (Field("a", 1, 3, "text"), Field("b", 9, 5, "text"))
    assert decode_fixed_width(lines, layout).collect()[0] == ("abc", "ij")


def test_epoch_round_trip_and_top_key(spark):
    from quarry.functions.parsing import format_epoch, parse_epoch
    from quarry.operators.summaries import top_key

    spark.conf.set("spark.sql.session.timeZone", "UTC")
    df = spark.createDataFrame([("03151420",), ("02291200",)], "date string")
    rows = df.select(parse_epoch("date").alias("e"), format_epoch(parse_epoch("date")).alias("t")).collect()
    expected = int((dt.datetime(1970, 3, 15, 14, 20) - dt.datetime(1970, 1, 1)).total_seconds())
    assert rows[0].e == expected and rows[0].t == "03-15 14:20"
    assert rows[1].e is None and rows[1].t is None
    counts = spark.createDataFrame([(1, 5), (2, 9), (3, 9)], "Month int, count long")
    assert top_key(counts, "Month", "count").collect() == [(2, 9)]


def test_ties_at_rank_k_give_the_same_rows_under_any_partitioning(spark):
    rows = [("0301000" + str(i % 10), i % 3, 2000, o, d) for i, (o, d) in enumerate(
        [("SFO", "ORD"), ("JFK", "LAX"), ("ORD", "SEA"), ("LAX", "JFK"), ("SEA", "SFO")] * 6)]
    df = spark.createDataFrame(rows, "date string, delay int, distance int, origin string, destination string")
    one = flights.long_haul(df.repartition(1), above=1000, k=7).collect()
    many = flights.long_haul(df.repartition(7), above=1000, k=7).collect()
    assert one == many
    assert [(r.origin, r.destination) for r in one] == [("JFK", "LAX")] * 6 + [("LAX", "JFK")]


def test_trip_start_parts_ignore_the_session_time_zone(spark):
    from quarry.plans import trips

    df = spark.createDataFrame(
        [("03/10/2019 02:30",), ("12/31/2019 23:59",), ("13/01/2019 00:00",)], "starttime string"
    )
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for tz in ("UTC", "America/Chicago", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            rows = df.select(trips.start_date().alias("d"), trips.start_hour().alias("h")).collect()
            assert [(r.d, r.h) for r in rows] == [
                (dt.date(2019, 3, 10), 2),
                (dt.date(2019, 12, 31), 23),
                (None, None),
            ]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_station_gaps_take_the_earliest_longest_run(spark):
    days = [
        ("A", "19500101"), ("A", "19500104"), ("A", "19500105"), ("A", "19500108"),  # two 2-day runs
        ("B", "19500101"), ("B", "19500101"),  # one recorded day, repeated
    ]
    records = [(weather_line(date=d)[:4] + s.rjust(6, "0") + weather_line(date=d)[10:],) for s, d in days]
    lines = spark.createDataFrame(records, "value string")
    out = {r.WeatherStation: r for r in weather.station_gaps(weather.decode(lines)).collect()}
    a, b = out["00000A"], out["00000B"]
    assert (a.n_days, a.longest_gap_days, a.gap_start) == (4, 2, dt.date(1950, 1, 2))
    assert (b.n_days, b.longest_gap_days, b.gap_start) == (1, 0, None)


def test_battery_trend_breaks_ties_towards_the_fuller_start_and_emptier_end(spark):
    schema = devices.DEVICE_SCHEMA
    base = {f.name: None for f in schema.fields}
    # made-up readings: device 1 has two readings at its first and at its last time
    readings = [(1, 100, 9), (1, 100, 7), (1, 200, 5), (1, 300, 4), (1, 300, 2), (1, 400, None), (2, 50, 3)]
    rows = [
        tuple({**base, "device_id": d, "timestamp": t, "battery_level": b}[f.name] for f in schema.fields)
        for d, t, b in readings
    ]
    out = {r.device_id: r for r in devices.battery_trend(spark.createDataFrame(rows, schema)).collect()}
    one = out[1]
    assert (one.n_readings, one.first_timestamp, one.last_timestamp) == (5, 100, 300)
    assert (one.first_battery, one.last_battery, one.battery_drop) == (9, 2, 7)
    two = out[2]
    assert (two.first_battery, two.last_battery, two.battery_drop) == (3, 3, 0)
