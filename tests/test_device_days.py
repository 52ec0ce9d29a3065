"""Silent devices and devices per range of days, against plain loops over made-up readings."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from quarry.plans import devices
from quarry.streaming import devices as streams

HOUR = 3_600_000


def readings(spark, rows):
    known = {"device_id", "timestamp"}
    df = spark.createDataFrame(rows, "device_id long, timestamp long")
    return df.select(*(F.col(f.name) if f.name in known else F.lit(None).cast(f.dataType).alias(f.name) for f in devices.DEVICE_SCHEMA))


def plain_silences(rows, limit):
    now = max(t for _, t in rows)
    found = set()
    for device in {d for d, _ in rows}:
        seen = sorted({t for d, t in rows if d == device})
        found |= {(device, a, b) for a, b in zip(seen, seen[1:]) if b - a > limit}
        if now - seen[-1] > limit:
            found.add((device, seen[-1], None))
    return found


def test_silences_are_right_after_every_delivery(spark, fresh):
    r = random.Random(1)
    rows = [(r.randrange(12), 1_772_323_200_000 + HOUR * r.randrange(24 * 14)) for _ in range(260)]
    for end in (90, 180, 260):  # each delivery holds late readings and repeats some
        readings(spark, rows[max(0, end - 100) : end]).coalesce(1).write.mode("append").parquet(f"{fresh}/device_readings.parquet")
        found = streams.devices_silence_alerts(spark, fresh, sink=f"{fresh}/sink", checkpoint=f"{fresh}/checkpoint")
        assert sorted(map(tuple, found.collect()), key=repr) == sorted(plain_silences(rows[:end], 24 * HOUR), key=repr)


def test_ranges_of_days_from_stored_sketches(spark, fresh):
    r = random.Random(2)
    rows = [(r.randrange(3000), 1_772_323_200_000 + HOUR * r.choice([*range(72), *range(120, 144)])) for _ in range(6000)]
    for part in (rows[:2500], rows[2000:]):
        readings(spark, part).write.mode("overwrite").parquet(f"{fresh}/device_readings.parquet")
        found = devices.devices_active_between(spark, fresh, out=f"{fresh}/days").collect()
    by_day = {}
    for device, at in rows:
        by_day.setdefault(at // (24 * HOUR), set()).add(device)
    exact = {(a, b): len(set().union(*(by_day[d] for d in by_day if a <= d <= b))) for a in by_day for b in by_day if a <= b}
    epoch = dt.date(1970, 1, 1)
    got = {((x["first_day"] - epoch).days, (x["last_day"] - epoch).days): x["approx_devices"] for x in found}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - n) <= 0.05 * n for k, n in exact.items())
