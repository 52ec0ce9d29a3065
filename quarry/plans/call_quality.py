"""Finding dispatches whose place was entered wrongly: misspelled cities and addresses, and neighbourhoods that
don't hold the recorded location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.geography import areas_at
from quarry.plans.calls import TABLE
from quarry.session import ensure_checkpoint_dir
from quarry.sources.tables import load

BLANKS = r"[ \t\r\n]+"
NUMBER = r"[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)"
LOCATION = rf"^\s*\(\s*({NUMBER})\s*,\s*({NUMBER})\s*\)\s*$"


def _corrections(names: DataFrame, times: int) -> DataFrame:
    """``field, name, target``: each name that is one character from a name in ``times`` as many rows, and that name.

    Names one character apart agree once that character is left out. Each such remainder only keeps its most frequent
    name, so names are never compared pair by pair.
    """
    best = F.min(F.struct((-F.col("n")).alias("less"), F.col("name").alias("target"))).alias("best")
    places = F.when(F.length("name") > 0, F.sequence(F.lit(1), F.length("name")))
    rest = F.concat(F.substring("name", F.lit(1), F.col("place") - 1), F.expr("substring(name, place + 1)"))
    short = names.withColumn("place", F.explode(places)).withColumn("rest", rest).checkpoint()
    replaced = short.join(short.groupBy("field", "place", "rest").agg(best), ["field", "place", "rest"])
    inserted = names.join(short.groupBy("field", F.col("rest").alias("name")).agg(best), ["field", "name"])
    whole = names.select("field", F.col("name").alias("rest"), F.struct((-F.col("n")).alias("less"), F.col("name").alias("target")).alias("best"))
    deleted = short.join(whole, ["field", "rest"])
    columns = ["field", "name", "n", "best"]
    near = replaced.select(*columns).union(inserted.select(*columns)).union(deleted.select(*columns))
    near = near.groupBy("field", "name", "n").agg(F.min("best").alias("best"))
    return near.where(-F.col("best.less") >= F.col("n") * times).select("field", "name", "best.target")


def _follow(corrections: DataFrame) -> DataFrame:
    """``corrections`` with each target replaced by the last one reached from it.

    A target is always the more frequent name, so there are no circles, and each round doubles the steps taken.
    """
    corrections = corrections.checkpoint()
    while True:
        onward = corrections.select("field", F.col("name").alias("target"), F.col("target").alias("_next"))
        longer = corrections.join(onward, ["field", "target"], "left").checkpoint()
        if longer.where("_next is not null").isEmpty():
            return corrections
        corrections = longer.select("field", "name", F.coalesce("_next", "target").alias("target"))


def standard_spellings(calls: DataFrame, fields: tuple[str, ...] = ("City", "Address"), times: int = 10) -> DataFrame:
    """Per field and stored spelling: ``n_rows``, the ``number`` in it and the ``standard_name`` of what is left.

    Spellings with the same number and standard name mean the same place. Digits are never corrected, so that different
    house numbers stay apart; case and extra blanks don't matter. A name gives way to one that differs in a single
    character and is in at least ``times`` as many rows (the most frequent, then the first), and so on from there.
    """
    ensure_checkpoint_dir(calls.sparkSession)
    stored = F.explode(F.array(*(F.struct(F.lit(f).alias("field"), F.col(f).alias("spelling")) for f in fields))).alias("s")
    counted = calls.select(stored).select("s.*").where("spelling is not null").groupBy("field", "spelling").agg(F.count(F.lit(1)).alias("n_rows"))
    letters = F.regexp_replace(F.lower(F.regexp_replace("spelling", "[0-9]", "")), BLANKS, " ")
    spellings = counted.withColumns({"number": F.regexp_replace("spelling", "[^0-9]", ""), "name": F.trim(letters)}).checkpoint()
    names = spellings.groupBy("field", "name").agg(F.sum("n_rows").alias("n"))
    corrected = spellings.join(_follow(_corrections(names, times)), ["field", "name"], "left")
    return corrected.select("field", "spelling", "n_rows", "number", F.coalesce("target", "name").alias("standard_name"))


def misplaced_calls(calls: DataFrame, areas: DataFrame) -> DataFrame:
    """``RowID, Neighborhood, located_in``: dispatches recorded under another neighbourhood than their location's.

    ``Location`` is text ``(latitude, longitude)``. Where areas overlap, the recorded neighbourhood counts if it is one
    of them, else the first by name. ``located_in`` is NULL for a location in no area, missing or unreadable. Copies
    of a row count once. Each different location is looked up once.
    """
    rows = calls.select("RowID", "Neighborhood", "Location").distinct()
    latitude, longitude = (F.regexp_extract("Location", LOCATION, i).try_cast("double") for i in (1, 2))
    points = calls.select("Location").distinct().select("Location", latitude.alias("latitude"), longitude.alias("longitude")).dropna()
    found = areas_at(points, areas.withColumnRenamed("Neighborhood", "area"), "area")
    located = found.groupBy("Location").agg(F.collect_set("area").alias("areas"))
    recorded = F.when(F.array_contains("areas", F.col("Neighborhood")), F.col("Neighborhood"))
    placed = rows.join(located, "Location", "left").withColumn("located_in", F.coalesce(recorded, F.array_min("areas")))
    return placed.where(~F.col("Neighborhood").eqNullSafe(F.col("located_in"))).select("RowID", "Neighborhood", "located_in")


def calls_address_spellings(spark: SparkSession, root: str) -> DataFrame:
    """One standard spelling for each city and address, so that reports don't split them."""
    return standard_spellings(load(spark, root, TABLE))


def calls_neighborhood_check(spark: SparkSession, root: str) -> DataFrame:
    """Dispatches filed under another neighbourhood than the one their location lies in."""
    return misplaced_calls(load(spark, root, TABLE), load(spark, root, "neighborhood_areas"))
