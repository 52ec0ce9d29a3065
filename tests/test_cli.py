"""The command line lists the job runners and runs one into a folder."""

from __future__ import annotations

from quarry import cli


def test_runners_cover_every_dataset():
    names = cli.runners()
    for expected in ("candy_totals", "trips_daily_counts", "calls_by_type", "devices_low_battery",
                     "flights_long_haul", "staff_top_salaries", "weather_first_months",
                     "devices_stream_low_battery"):
        assert expected in names


def test_run_writes_the_result(spark, tiny, fresh):
    out = f"{fresh}/types"
    cli.main(["run", "calls_by_type", tiny, "--arg", "year=2017", "--out", out])
    written = spark.read.parquet(out)
    assert written.columns == ["CallType", "count"]
    assert written.count() > 0


def test_list_prints_every_runner_with_its_description(capsys):
    cli.main(["list"])
    out = capsys.readouterr().out.splitlines()
    assert len(out) == len(cli.runners())
    line = next(line for line in out if line.startswith("weather_first_months"))
    assert "first" in line.split(None, 1)[1]


def test_run_writes_csv_with_a_header(spark, tiny, fresh):
    out = f"{fresh}/months"
    cli.main(["run", "weather_year_report", tiny, "--out", out, "--format", "csv"])
    back = spark.read.option("header", "true").csv(out)
    assert back.columns == ["Year", "Month", "AvgTemperature"]


def test_arguments_keep_codes_with_leading_zeros_as_text():
    assert cli._value("2017") == 2017
    assert cli._value("0.5") == 0.5
    assert cli._value("0301") == "0301"
    assert cli._value("ORD") == "ORD"
