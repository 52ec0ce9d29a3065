"""File readers and writers: CSV under several schema modes, JSON Lines, text, Parquet.

Readers return lazy DataFrames. Writers replace the target folder and return the folder read back
(with the writer's schema where the format loses types), so a caller can verify a write without
holding the data. Compression codecs are the writer's options, not code of ours.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# ---------------------------------------------------------------- readers


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    header: bool = True,
    infer: bool = False,
    **options: str,
) -> DataFrame:
    """CSV with or without header.

    * ``schema`` given (a ``StructType`` or DDL text): columns are bound by position, no inference.
    * ``infer=True``: types are inferred from a full pass over the data.
    * neither: header names (or ``_c0``, ``_c1``, ...) with every column a string.
    """
    reader = spark.read.options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path, header=header, inferSchema=infer and schema is None)


def scan_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """CSV with a header, types inferred."""
    return scan_csv(spark, path, infer=True)


def scan_csv_strings(spark: SparkSession, path: str) -> DataFrame:
    """CSV with a header, every column a string."""
    return scan_csv(spark, path)


def scan_csv_headerless(spark: SparkSession, path: str) -> DataFrame:
    """Header-less CSV with default options: columns ``_c0``, ``_c1``, ... as strings."""
    return scan_csv(spark, path, header=False)


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line, in column ``value``."""
    return spark.read.text(path)


def scan_json(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """JSON Lines bound by field name to a declared schema; absent fields are NULL."""
    return spark.read.schema(schema).json(path)


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet file or folder; filters and projections reach the scan."""
    return spark.read.parquet(path)


def bind_by_position(df: DataFrame, schema: StructType) -> DataFrame:
    """Apply a declared schema by column position, as a CSV reader does: rename, then cast.

    Values that do not fit the declared type become NULL.
    """
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"{len(df.columns)} columns do not fit a {len(schema.fields)}-field schema")
    return df.select(
        *[
            df[src].try_cast(f.dataType).alias(f.name) if df.schema[src].dataType != f.dataType
            else df[src].alias(f.name)
            for src, f in zip(df.columns, schema.fields)
        ]
    )


# ---------------------------------------------------------------- writers


def _writer(df: DataFrame, partition_by: tuple[str, ...] = ()):
    w = df.write.mode("overwrite")
    return w.partitionBy(*partition_by) if partition_by else w


def sink_parquet(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Replace ``path`` with a Parquet folder; return it read back."""
    _writer(df, partition_by).parquet(path)
    return df.sparkSession.read.parquet(path)


def sink_json(df: DataFrame, path: str, compression: str | None = None) -> DataFrame:
    """Replace ``path`` with JSON Lines (``compression`` e.g. ``lz4``); return it read back typed."""
    w = _writer(df)
    if compression:
        w = w.option("compression", compression)
    w.json(path)
    return df.sparkSession.read.schema(df.schema).json(path)


def sink_json_lz4(df: DataFrame, path: str) -> DataFrame:
    """LZ4-compressed JSON Lines (``.json.lz4`` part files)."""
    return sink_json(df, path, compression="lz4")


#: Keeps padded and empty text, and tells null from empty text, on writing and reading alike.
FAITHFUL_CSV = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\u0001null",
}


def sink_csv(
    df: DataFrame,
    path: str,
    header: bool = True,
    compression: str | None = None,
    single_file: bool = False,
    line_breaks: bool = True,
    stored: bool = False,
) -> DataFrame:
    """Replace ``path`` with CSV; return it read back with the frame's schema.

    Nulls are written as ``FAITHFUL_CSV`` says; line breaks within text are quoted.

    ``single_file`` writes exactly one part file. The rows are first shuffled into one partition
    rather than coalesced, so the work above the write keeps its parallelism and only the write
    itself runs in one task. ``stored=True`` says that the rows are only read from files, with no
    work left to share; then that task reads the files itself and nothing is shuffled.

    ``line_breaks=False`` says that no text holds a line break. Then many tasks share the reading of a large file;
    otherwise each file is read by one.
    """
    out = df
    if single_file:
        out = df.coalesce(1) if stored else df.repartition(1)
    w = _writer(out).option("header", header).options(**FAITHFUL_CSV)
    if compression:
        w = w.option("compression", compression)
    w.csv(path)
    return df.sparkSession.read.schema(df.schema).options(**FAITHFUL_CSV).csv(path, header=header, multiLine=line_breaks)


def sink_csv_lz4(df: DataFrame, path: str, line_breaks: bool = True) -> DataFrame:
    """LZ4-compressed CSV with a header."""
    return sink_csv(df, path, compression="lz4", line_breaks=line_breaks)


def sink_csv_snappy(df: DataFrame, path: str) -> DataFrame:
    """Snappy-compressed CSV without a header."""
    return sink_csv(df, path, header=False, compression="snappy")


def sink_csv_single(df: DataFrame, path: str, line_breaks: bool = True, stored: bool = False) -> DataFrame:
    """CSV with a header in exactly one data file."""
    return sink_csv(df, path, single_file=True, line_breaks=line_breaks, stored=stored)


def sink_text(df: DataFrame, path: str) -> DataFrame:
    """One line per row of a single string column."""
    _writer(df).text(path)
    return df.sparkSession.read.text(path)


def write_all(writes: dict[str, Callable[[], DataFrame]]) -> dict[str, DataFrame]:
    """Run independent writes as concurrent Spark jobs; returns each write's read-back by name.

    Each write is its own job reading the same input; submitted together, their tasks share the
    executors, so a write whose input has few splits does not leave the rest of the cluster idle.
    A failure in any write is raised after all have finished.
    """
    if not writes:
        return {}
    with ThreadPoolExecutor(max_workers=len(writes)) as pool:
        futures = {name: pool.submit(write) for name, write in writes.items()}
        return {name: future.result() for name, future in futures.items()}
