"""Distances on the globe, and which area a point lies in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Kilometres between two points given in degrees, on a sphere; NULL if a coordinate is."""
    across = F.pow(F.sin(F.radians(lat2 - lat1) / 2), 2)
    along = F.pow(F.sin(F.radians(lon2 - lon1) / 2), 2)
    half = across + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * along
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(half > 1, 1.0).otherwise(half)))


def _inside(edges: Column, latitude: Column, longitude: Column) -> Column:
    """Whether a line from the point eastwards crosses an odd number of edges."""

    def crossed(edge: Column) -> Column:
        a, b = edge["a"], edge["b"]
        meets_at = a["longitude"] + (latitude - a["latitude"]) * (b["longitude"] - a["longitude"]) / F.nullif(b["latitude"] - a["latitude"], F.lit(0.0))
        return ((a["latitude"] > latitude) != (b["latitude"] > latitude)) & (longitude < meets_at)

    return F.size(F.filter(edges, crossed)) % 2 == 1


def areas_by_cell(areas: DataFrame, name: str) -> tuple[DataFrame, dict[str, float]]:
    """Areas once for each cell of a grid that their surrounding box reaches into, and the height and width of a cell.

    ``_latitude, _longitude`` number the cells. These are as large as the boxes are on average (root mean square), which
    makes at most four cells per area. In each cell an area only keeps the sides that a line eastwards from there can
    meet, so that a finely drawn outline costs little more than a rough one.
    """
    corner = "outline[(i + 1) % size(outline)]"
    edges = F.expr(f"transform(outline, (c, i) -> struct(c as a, {corner} as b))").alias("edges")
    whole = F.forall("outline", lambda c: c["latitude"].isNotNull() & c["longitude"].isNotNull())
    ends = [end(F.col(f"outline.{axis}")).alias(f"{label}_{axis}") for axis in ("latitude", "longitude") for label, end in (("low", F.array_min), ("high", F.array_max))]
    boxed = areas.where(whole & (F.size("outline") > 2)).select(F.col(name), edges, *ends)
    sizes = boxed.agg(*(F.sqrt(F.avg(F.pow(F.col(f"high_{axis}") - F.col(f"low_{axis}"), 2))).alias(axis) for axis in ("latitude", "longitude"))).first()
    cells = {axis: sizes[axis] or 1.0 for axis in ("latitude", "longitude")}
    for axis, size in cells.items():
        reached = F.sequence(F.floor(F.col(f"low_{axis}") / size), F.floor(F.col(f"high_{axis}") / size))
        boxed = boxed.withColumn(f"_{axis}", F.explode(reached))

    def met(edge: Column) -> Column:
        a, b = edge["a"], edge["b"]
        rows = [F.floor(end["latitude"] / cells["latitude"]) for end in (a, b)]
        east = F.floor(F.greatest(a["longitude"], b["longitude"]) / cells["longitude"])
        return F.col("_latitude").between(F.least(*rows), F.greatest(*rows)) & (east >= F.col("_longitude"))

    return boxed.withColumn("edges", F.filter("edges", met)), cells


def areas_at(points: DataFrame, areas: DataFrame, name: str) -> DataFrame:
    """``points`` (with ``latitude, longitude``) once for each area that they lie in, with the area's ``name``.

    ``areas.outline`` lists corners, the last joined to the first by a straight side; areas with a missing coordinate
    are left out. Points are only compared with areas of their cell of a grid whose surrounding box holds them.
    """
    boxed, cells = areas_by_cell(areas, name)
    near = points.withColumns({f"_{axis}": F.floor(F.col(axis) / size) for axis, size in cells.items()}).join(boxed, ["_latitude", "_longitude"])
    for axis in cells:
        near = near.where(F.col(axis).between(F.col(f"low_{axis}"), F.col(f"high_{axis}")))
    return near.where(_inside(F.col("edges"), F.col("latitude"), F.col("longitude"))).select(*points.columns, name)
