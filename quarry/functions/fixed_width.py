"""Decoding of fixed-width surface weather records into a typed table.

A layout is a list of fields, each with its 1-based start, its length and how to read the slice.
Decoding is a single ``select`` of slice-and-parse expressions over the raw line, so it runs as one
code-generated projection with no Python workers, however wide the layout.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.parsing import parse_date, parse_int, parse_scaled, slice_text


@dataclass(frozen=True)
class Field:
    """One field of a fixed-width record.

    ``kind`` is ``text`` (slice as is), ``int``, ``float`` (32-bit, unscaled), ``scaled``
    (32-bit float divided by ``divisor``, giving a double) or ``date`` (``fmt`` pattern).
    """

    name: str
    start: int
    length: int
    kind: str
    divisor: int | None = None
    fmt: str | None = None

    def expr(self, line: Column) -> Column:
        raw = slice_text(line, self.start, self.length)
        if self.kind == "text":
            value = raw
        elif self.kind == "int":
            value = parse_int(raw)
        elif self.kind == "float":
            value = parse_scaled(raw)
        elif self.kind == "scaled":
            value = parse_scaled(raw, self.divisor)
        elif self.kind == "date":
            value = parse_date(raw, self.fmt or "yyyyMMdd")
        else:
            raise ValueError(f"unknown field kind {self.kind!r}")
        return value.alias(self.name)


# The mandatory part of a surface observation record (the first 105 characters): field name,
# 1-based start, length and reading. Temperature, pressure and coordinates carry implied decimals;
# the dew point is read unscaled, and all-nines placeholders are kept as they are.
WEATHER_LAYOUT: tuple[Field, ...] = (
    Field("WeatherStation", 5, 6, "text"),
    Field("WBAN", 11, 5, "text"),
    Field("ObservationDate", 16, 8, "date", fmt="yyyyMMdd"),
    Field("ObservationHour", 24, 4, "int"),
    Field("Latitude", 29, 6, "scaled", divisor=1000),
    Field("Longitude", 35, 7, "scaled", divisor=1000),
    Field("Elevation", 47, 5, "int"),
    Field("WindDirection", 61, 3, "int"),
    Field("WDQualityCode", 64, 1, "int"),
    Field("SkyCeilingHeight", 71, 5, "int"),
    Field("SCQualityCode", 76, 1, "int"),
    Field("VisibilityDistance", 79, 6, "int"),
    Field("VDQualityCode", 86, 1, "int"),
    Field("AirTemperature", 88, 5, "scaled", divisor=10),
    Field("ATQualityCode", 93, 1, "int"),
    Field("DewPoint", 94, 5, "float"),
    Field("DPQualityCode", 99, 1, "int"),
    Field("AtmosphericPressure", 100, 5, "scaled", divisor=10),
    Field("APQualityCode", 105, 1, "int"),
)

# Length of the mandatory part; shorter lines were cut in transit.
WEATHER_RECORD_LENGTH = 105


def decode_fixed_width(
    lines: DataFrame,
    layout: tuple[Field, ...] = WEATHER_LAYOUT,
    line_col: str = "value",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """One typed row per line; ``keep`` names extra columns (or expressions' inputs) to carry along."""
    line = F.col(line_col)
    return lines.select(*[f.expr(line) for f in layout], *keep)
