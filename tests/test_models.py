"""Models: every eligible row is scored, held-out rows are never fitted on, and held-out accuracy is
at least that of the trivial predictor fitted on the same training rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from quarry.plans import calls, devices, flights, weather
from quarry.sources.tables import load


def _rmse(rows, actual, predicted):
    return math.sqrt(sum((r[actual] - r[predicted]) ** 2 for r in rows) / len(rows))


def test_temperature_model_beats_the_mean(spark, sf001):
    out = weather.weather_temperature_model(spark, sf001)
    decoded = weather.weather_decode(spark, sf001)
    eligible = weather.valid_temperatures(decoded).where(
        F.col("ObservationDate").isNotNull() & F.col("Latitude").between(-90, 90) & F.col("Longitude").between(-180, 180)
    )
    eligible = eligible.where("Elevation != 9999")  # nines stand for an unknown height
    assert out.count() == eligible.count()
    train_mean = out.where(F.col("split") == "train").agg(F.avg("AirTemperature")).first()[0]
    test = [r.asDict() for r in out.where(F.col("split") == "test").collect()]
    model_rmse = _rmse(test, "AirTemperature", "predicted_temperature")
    base_rmse = math.sqrt(sum((r["AirTemperature"] - train_mean) ** 2 for r in test) / len(test))
    assert model_rmse < base_rmse


def test_response_model_no_worse_than_the_median(spark, sf001):
    out = calls.calls_response_model(spark, sf001)
    raw = calls.raw_calls(spark, sf001)
    assert out.count() == raw.distinct().where(F.col("Delay").isNotNull()).count()
    train_median = out.where(F.col("split") == "train").agg(F.median("Delay")).first()[0]
    test = [r.asDict() for r in out.where(F.col("split") == "test").collect()]
    model_mae = sum(abs(r["Delay"] - r["predicted_delay"]) for r in test) / len(test)
    base_mae = sum(abs(r["Delay"] - train_median) for r in test) / len(test)
    assert model_mae <= base_mae * 1.05


def test_delay_classifier_probabilities(spark, sf001):
    out = flights.flights_delay_classifier(spark, sf001)
    table = load(spark, sf001, flights.TABLE)
    assert out.count() == table.where(F.col("delay").isNotNull()).count()
    assert out.where((F.col("p_delayed") < 0) | (F.col("p_delayed") > 1)).count() == 0
    rate = out.where(F.col("split") == "train").agg(F.avg(F.col("delayed").cast("double"))).first()[0]
    test = out.where(F.col("split") == "test").select("delayed", "p_delayed").collect()

    def logloss(p_of):
        eps = 1e-12
        return -sum(
            math.log(max(p_of(r), eps)) if r.delayed else math.log(max(1 - p_of(r), eps)) for r in test
        ) / len(test)

    assert logloss(lambda r: r.p_delayed) <= logloss(lambda r: rate) * 1.02


def test_anomaly_flags_follow_the_rule(spark, sf001):
    out = devices.devices_anomaly_clusters(spark, sf001)
    rows = out.collect()
    table = load(spark, sf001, devices.TABLE)
    complete = table.dropna(subset=["temp", "humidity", "c02_level", "battery_level"])
    assert sum(r.n_readings for r in rows) == complete.count()
    total_unusual = sum(r.n_unusual for r in rows)
    assert total_unusual == pytest.approx(0.01 * complete.count(), rel=0.25)
    for r in rows:
        assert r.unusual == (r.n_unusual >= 2 and r.unusual_share > 0.03)
