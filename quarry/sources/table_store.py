"""Where published tables go: a JDBC database, or a database of the Spark session catalog.

Jobs that publish tables write through a ``TableStore`` so the same job runs against a real
database (``JdbcStore``) or against the session catalog (``CatalogStore``), whose managed tables
live in a folder of the caller's choosing. Both honour the writer modes: ``overwrite`` creates or
replaces, ``errorifexists`` raises and leaves an existing table unchanged.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from quarry.session import fresh_dir
from quarry.sources import jdbc
from quarry.sources.catalog import create_database


class TableStore:
    def write(self, df: DataFrame, name: str, mode: str = "overwrite") -> None:
        raise NotImplementedError

    def read(self, name: str) -> DataFrame:
        raise NotImplementedError

    def query(self, sql: str) -> DataFrame:
        """Run ``sql`` in the store (table names unqualified)."""
        raise NotImplementedError


class CatalogStore(TableStore):
    """Managed tables of one session-catalog database."""

    def __init__(self, spark: SparkSession, database: str | None = None, location: str | None = None):
        self.spark = spark
        self.database = database or f"quarry_{uuid.uuid4().hex[:12]}"
        create_database(spark, self.database, location or fresh_dir(spark, "tables"))

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def write(self, df: DataFrame, name: str, mode: str = "overwrite") -> None:
        df.write.mode(mode).saveAsTable(self.qualified(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def query(self, sql: str) -> DataFrame:
        previous = self.spark.catalog.currentDatabase()
        self.spark.catalog.setCurrentDatabase(self.database)
        try:
            return self.spark.sql(sql)
        finally:
            self.spark.catalog.setCurrentDatabase(previous)


class JdbcStore(TableStore):
    """Tables of a database reached over JDBC."""

    def __init__(self, spark: SparkSession, conn: jdbc.JdbcConnection, partition_column: str | None = None):
        self.spark = spark
        self.conn = conn
        self.partition_column = partition_column

    def write(self, df: DataFrame, name: str, mode: str = "overwrite") -> None:
        jdbc.write_jdbc(df, self.conn, name, mode)

    def read(self, name: str) -> DataFrame:
        return jdbc.scan_jdbc_table(self.spark, self.conn, name, self.partition_column)

    def query(self, sql: str) -> DataFrame:
        return jdbc.scan_jdbc_query(self.spark, self.conn, sql)
