"""Database tables over JDBC: parallel whole-table reads, pushed queries, replacing and create-only writes.

Connection settings come from the caller (or the environment), never from code. The database's JDBC
driver jar is supplied with the application (``--jars``). Whole-table reads are split into
``num_partitions`` range reads on a numeric column, so a large table is not pulled through one task.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class JdbcConnection:
    """Where and how to connect. ``properties`` pass through to the driver (``fetchsize``, ...)."""

    url: str
    user: str | None = None
    password: str | None = None
    driver: str | None = None
    properties: dict[str, str] = field(default_factory=dict)

    @classmethod
    def from_env(cls, prefix: str = "JDBC") -> "JdbcConnection":
        """Settings from ``<prefix>_URL``, ``<prefix>_USER``, ``<prefix>_PASSWORD``, ``<prefix>_DRIVER``."""
        return cls(
            url=os.environ[f"{prefix}_URL"],
            user=os.environ.get(f"{prefix}_USER"),
            password=os.environ.get(f"{prefix}_PASSWORD"),
            driver=os.environ.get(f"{prefix}_DRIVER"),
        )

    def options(self) -> dict[str, str]:
        opts = {"url": self.url, **self.properties}
        if self.user is not None:
            opts["user"] = self.user
        if self.password is not None:
            opts["password"] = self.password
        if self.driver is not None:
            opts["driver"] = self.driver
        return opts


def partitioned_read_options(
    table: str, column: str, lower: int, upper: int, num_partitions: int, fetch_size: int = 10000
) -> dict[str, str]:
    """Options that split a whole-table read into ``num_partitions`` range queries on ``column``."""
    if upper < lower:
        raise ValueError("upper bound below lower bound")
    return {
        "dbtable": table,
        "partitionColumn": column,
        "lowerBound": str(lower),
        "upperBound": str(upper + 1),
        "numPartitions": str(max(1, num_partitions)),
        "fetchsize": str(fetch_size),
    }


def scan_jdbc_table(
    spark: SparkSession,
    conn: JdbcConnection,
    table: str,
    partition_column: str | None = None,
    num_partitions: int = 8,
) -> DataFrame:
    """A whole database table. With ``partition_column``, its bounds are read first (one small query)
    and the table is fetched by ``num_partitions`` parallel range reads."""
    options = {"dbtable": table}
    if partition_column is not None:
        bounds = f"SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}"
        lo, hi = scan_jdbc_query(spark, conn, bounds).first()
        if lo is not None:
            options = partitioned_read_options(table, partition_column, int(lo), int(hi), num_partitions)
    # A reader keeps all options it was ever given, so each read starts from a new one.
    return spark.read.format("jdbc").options(**conn.options()).options(**options).load()


def scan_jdbc_query(spark: SparkSession, conn: JdbcConnection, sql: str) -> DataFrame:
    """The result of ``sql`` run by the database (filters inside ``sql`` are evaluated there)."""
    return spark.read.format("jdbc").options(**conn.options()).option("query", sql).load()


def write_jdbc(
    df: DataFrame,
    conn: JdbcConnection,
    table: str,
    mode: str = "overwrite",
    batch_size: int = 10000,
    column_types: str | None = None,
) -> None:
    """Write ``df`` to database table ``table``.

    ``mode="overwrite"`` creates or replaces; ``mode="errorifexists"`` raises ``AnalysisException``
    when the table exists and leaves it unchanged. Inserts run from the executors, one connection
    per partition, in batches of ``batch_size``. ``column_types`` (DDL) sets column types on create.
    """
    w = df.write.format("jdbc").mode(mode).options(**conn.options()).option("dbtable", table)
    w = w.option("batchsize", str(batch_size))
    if column_types:
        w = w.option("createTableColumnTypes", column_types)
    w.save()


def sink_jdbc(
    df: DataFrame,
    conn: JdbcConnection,
    table: str,
    mode: str = "overwrite",
    batch_size: int = 10000,
    column_types: str | None = None,
) -> DataFrame:
    """``write_jdbc``, then the table read back."""
    write_jdbc(df, conn, table, mode, batch_size, column_types)
    return scan_jdbc_table(df.sparkSession, conn, table)
