"""Session views, catalog tables and schema reports, all returned as DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def sql_over_view(df: DataFrame, name: str, sql: str) -> DataFrame:
    """Register ``df`` as session view ``name`` and run ``sql`` (which refers to it) in Spark SQL."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(sql)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as session view ``name`` and return a full read of the view by name."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def catalog_columns(spark: SparkSession, name: str) -> DataFrame:
    """Columns of a table or view from the session catalog: name, simple type name, nullability."""
    cols = spark.catalog.listColumns(name)
    rows = [(c.name, c.dataType, bool(c.nullable)) for c in cols]
    return spark.createDataFrame(rows, "column_name string, data_type string, nullable boolean")


def schema_report(df: DataFrame) -> DataFrame:
    """One row per column in table order: ``column``, ``type`` (simple type name), ``nullable``."""
    rows = [(f.name, f.dataType.simpleString(), f.nullable) for f in df.schema.fields]
    return df.sparkSession.createDataFrame(rows, "column string, type string, nullable boolean")


def table_profile(df: DataFrame) -> DataFrame:
    """Schema of ``df`` with its row count on every row: ``column``, ``type``, ``n_rows``.

    The count is one distributed aggregate; the column list is attached to its single result row
    with ``inline``, so no join is needed and the rows keep table order.
    """
    columns = F.array(
        *[
            F.struct(F.lit(f.name).alias("column"), F.lit(f.dataType.simpleString()).alias("type"))
            for f in df.schema.fields
        ]
    )
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.inline(columns), "n_rows")


def save_table(df: DataFrame, name: str, mode: str = "overwrite", path: str | None = None) -> DataFrame:
    """Save ``df`` as a catalog table (``mode`` as for ``DataFrameWriter``); read it back by name.

    The catalog manages the files unless ``path`` says where they go.

    ``mode="errorifexists"`` raises ``AnalysisException`` and leaves an existing table untouched.
    """
    df.write.mode(mode).saveAsTable(name, **({"path": path} if path else {}))
    return df.sparkSession.table(name)


def create_database(spark: SparkSession, name: str, location: str) -> str:
    """Create (if absent) a catalog database whose managed tables live under ``location``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    return name


def sql_text(value: str) -> str:
    """A text value as a literal of Spark SQL."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
