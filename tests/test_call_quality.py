"""Unit teams, standard spellings, misplaced calls and bike service, against plain loops."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from quarry.functions import geography
from quarry.plans import call_quality, calls, trips


def one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_unit_teams_count_every_set_once(spark):
    r = random.Random(3)
    sent = [(call, f"E{r.choice([1, 1, 1, 2, 2, 3, 4, 5, 6])}") for call in range(200) for _ in range(r.randrange(1, 6))]
    sent += sent[:50]  # repeated rows
    units = defaultdict(set)
    for call, unit in sent:
        units[call].add(unit)
    expected = Counter(team for found in units.values() for size in range(2, 7) for team in combinations(sorted(found), size))
    raw = spark.createDataFrame(sent, "CallNumber long, UnitID string")
    for share in (0.0005, 0.05):  # 0.05 of 200 calls: exactly 10
        got = {tuple(t["units"]): t["n_calls"] for t in calls.unit_teams(raw, share).collect()}
        assert got == {team: n for team, n in expected.items() if n >= max(2, round(share * 200, 6))}
    assert calls.unit_teams(raw.limit(0)).collect() == []


def plain_spellings(values):
    rows = Counter(v for v in values if v is not None)
    name = {v: " ".join("".join(c for c in v.lower() if c not in "0123456789").split()) for v in rows}
    n = Counter()
    for value, count in rows.items():
        n[name[value]] += count

    def standard(one):
        near = [other for other in n if one_apart(one, other) and n[other] >= 10 * n[one]]
        return standard(min(near, key=lambda x: (-n[x], x))) if near else one

    return {v: (rows[v], "".join(c for c in v if c in "0123456789"), standard(name[v])) for v in rows}


def test_spellings_lead_to_the_frequent_name(spark):
    r = random.Random(4)
    streets = ["100 Main St", "200 MAIN  ST", "100 Oak Ave", "7"] * 120
    typos = ["100 Man St", "100 Maiin St", "100 Mian St", "200 Mai St ", "100 Oak\tAve", "1 Oek Ave", "x", "", "Ma St", None, "é Main St"]
    values = streets + typos * 2 + ["100 Mainn St"] * 23 + ["Mainnn St"] * 2
    values += ["".join(r.choice("ab") for _ in range(r.randrange(5))) for _ in range(60)] + ["ab"] * 300
    df = spark.createDataFrame([(v, None) for v in values], "City string, Address string")
    got = {s["spelling"]: (s["n_rows"], s["number"], s["standard_name"]) for s in call_quality.standard_spellings(df).collect()}
    assert got == plain_spellings(values)
    assert got["100 Man St"][1:] == ("100", "main st") and got["Mainnn St"][2] == "main st"
    assert call_quality.standard_spellings(df.limit(0)).collect() == []


def inside(outline, x, y):
    odd = False
    for (ax, ay), (bx, by) in zip(outline, outline[1:] + outline[:1]):
        if (ax > x) != (bx > x) and y < ay + (x - ax) * (by - ay) / (bx - ax):
            odd = not odd
    return odd


def test_misplaced_calls(spark):
    r = random.Random(5)
    areas = [("A", [(0.0, 0.0), (0.0, 4.0), (4.0, 4.0), (4.0, 0.0)]), ("B", [(3.0, 3.0), (9.0, 3.0), (5.0, 5.0), (9.0, 9.0), (3.0, 9.0)])]
    areas += [("C", [(-30.0, -30.0), (-1.0, -30.0), (-1.0, -1.0)]), ("A", [(20.0, 20.0), (20.0, 20.1), (20.1, 20.0)])]
    rows = []
    for i in range(600):
        x, y = r.uniform(-12, 12), r.uniform(-12, 12)
        rows.append((f"r{i}", r.choice(["A", "B", "C", "None", None]), f"({x}, {y})", x, y))
    expected = set()
    for row, hood, _, x, y in rows:
        found = sorted({name for name, outline in areas if inside(outline, x, y)})
        where = hood if hood in found else found[0] if found else None
        if where != hood:
            expected.add((row, hood, where))
    rows += [("odd1", "A", None, 0, 0), ("odd2", None, "here", 0, 0), ("odd3", "B", "(1, )", 0, 0), rows[0]]
    expected |= {("odd1", "A", None), ("odd3", "B", None)}
    calls_df = spark.createDataFrame([r[:3] for r in rows], "RowID string, Neighborhood string, Location string")
    outlines = [(n, o) for n, o in areas] + [("None", [(0.0, 0.0), (None, 50.0), (50.0, 0.0)])]
    areas_df = spark.createDataFrame(outlines, "Neighborhood string, outline array<struct<latitude:double,longitude:double>>")
    got = call_quality.misplaced_calls(calls_df, areas_df).collect()
    assert len(got) == len(expected) and {tuple(g) for g in got} == expected
    nowhere = call_quality.misplaced_calls(calls_df, areas_df.limit(0)).collect()
    assert {g["located_in"] for g in nowhere} == {None}


def test_finely_drawn_areas_are_compared_side_by_side(spark):
    r = random.Random(8)

    def round_area(x, y, radius, corners=360):
        return [(x + radius * math.sin(2 * math.pi * i / corners), y + radius * math.cos(2 * math.pi * i / corners)) for i in range(corners)]

    areas = [("large", round_area(0, 0, 8)), *((f"small{i}", round_area(r.uniform(-8, 8), r.uniform(-8, 8), 1)) for i in range(30))]
    areas_df = spark.createDataFrame(areas, "area string, outline array<struct<latitude:double,longitude:double>>")
    points = [(i, r.uniform(-9, 9), r.uniform(-9, 9)) for i in range(400)]
    found = geography.areas_at(spark.createDataFrame(points, "id int, latitude double, longitude double"), areas_df, "area").collect()
    assert sorted((f["id"], f["area"]) for f in found) == sorted((i, name) for i, x, y in points for name, outline in areas if inside(outline, x, y))
    cells, _ = geography.areas_by_cell(areas_df, "area")
    sides = [len(c["edges"]) for c in cells.where("area = 'large'").collect()]
    assert len(sides) > 9 and max(sides) < 180


def km(a, b):
    (x1, y1), (x2, y2) = ([math.radians(v) for v in p] for p in (a, b))
    return 6371 * math.acos(min(1.0, math.sin(x1) * math.sin(x2) + math.cos(x1) * math.cos(x2) * math.cos(y1 - y2)))


def test_bike_service_follows_moved_stations(spark):
    r = random.Random(6)
    start = dt.date(2019, 1, 1)
    places = [(i, r.randrange(6), start + dt.timedelta(days=r.randrange(-20, 80, 10)), r.uniform(40, 40.2), r.uniform(-100, -99.8)) for i in range(40)]
    places.append((40, 1, start + dt.timedelta(days=50), None, None))
    ridden = [(i, start + dt.timedelta(days=r.randrange(120)), r.randrange(4), r.randrange(7), r.randrange(7)) for i in range(300)]

    def place(station, day):
        known = [p for p in places if p[1] == station and p[2] <= day and p[3] is not None]
        return max(known, key=lambda p: (p[2], p[0]))[3:] if known else None

    months = defaultdict(list)
    for _, day, bike, a, b in ridden:
        ends = place(a, day), place(b, day)
        months[bike, day.replace(day=1)].append(km(*ends) if all(ends) else None)
    rows = [(i, f"{day:%m/%d/%Y} 23:59", bike, a, b) for i, day, bike, a, b in ridden]
    trips_df = spark.createDataFrame([*rows, rows[0], (999, "02/30/2019 10:00", 1, 1, 1)], "trip_id long, starttime string, bikeid int, from_station_id int, to_station_id int")
    placed = [(i, s, f"{d:%m/%d/%Y}", x, y) for i, s, d, x, y in places] + [(99, 2, "soon", 1.0, 1.0)]
    placed_df = spark.createDataFrame(placed, "placement_id long, station_id int, since string, latitude double, longitude double")
    got = {(g["bikeid"], g["month"]): g for g in trips.bike_service(trips_df, placed_df).collect()}
    assert got.keys() == months.keys()
    total = defaultdict(float)
    for key in sorted(months):
        length, before = sum(v for v in months[key] if v is not None), total[key[0]]
        total[key[0]] += length
        assert (got[key]["n_trips"], got[key]["n_unmeasured"]) == (len(months[key]), months[key].count(None))
        assert got[key]["km"] == pytest.approx(length, abs=1e-3) and got[key]["km_total"] == pytest.approx(total[key[0]], abs=1e-3)
        assert got[key]["n_services"] == total[key[0]] // 25 - before // 25
