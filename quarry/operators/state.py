"""Keyed state tables: merge batches of changes, rewriting only the parts they touch.

The state lives in ``<root>/v=<n>/part=<p>``: every merge writes one version holding just the parts that
its keys fall into, and a part's rows are those of its newest complete version. Version numbers belong to
the table, not to a stream, so a stream started anew on an old table goes on where the table stands.
Merging a batch twice gives the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """One row per key: the row with the greatest ``order_col``; ties go to the greatest whole row.

    A ``max`` over a struct is an ordinary partial/final aggregate, so a key with very many rows
    is reduced on the map side before the shuffle.
    """
    others = [c for c in df.columns if c not in keys and c != order_col]
    best = F.max(F.struct(F.col(order_col), *[F.col(c) for c in others])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}") for c in [order_col, *others]]).select(
        *df.columns
    )


def file_system(spark: SparkSession, path: str):
    """Hadoop FileSystem and Path for ``path`` (any shared store Spark can write to). PySpark has no
    public folder-listing API, so this goes through the JVM gateway, as Spark's own helpers do."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


class StateTable:
    """A table of one row per key at ``root``, written by one stream at a time.

    ``part`` maps a row to its part: by default one of ``parts`` by the hash of the keys. A part is merged in one
    task, so a larger table wants more parts; their number stays the same for the life of a table.
    """

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], part: Column | None = None, parts: int = 64):
        self.spark, self.root, self.keys = spark, root.rstrip("/"), list(keys)
        self.part = F.pmod(F.xxhash64(*self.keys), F.lit(parts)) if part is None else part
        self._written: set[str] = set()

    def _names(self, pattern: str) -> list[str]:
        """Paths below the root, from the version on, that fit a pattern."""
        fs, path = file_system(self.spark, f"{self.root}/{pattern}")
        depth = pattern.count("/") + 1
        return ["/".join(s.getPath().toString().split("/")[-depth:]) for s in fs.globStatus(path) or []]

    def parts(self) -> dict[str, str]:
        """The newest complete folder of every part."""
        complete = {name.split("/")[0] for name in self._names("v=*/_SUCCESS")}
        found = [name.split("/") for name in self._names("v=*/part=*")]
        found = sorted((int(version[2:]), version, part) for version, part in found if version in complete)
        return {part: f"{self.root}/{version}/{part}" for _, version, part in found}

    def read(self) -> DataFrame | None:
        """The table as it stands, or None before the first merge."""
        folders = self.parts()
        return self.spark.read.parquet(*folders.values()) if folders else None

    def keep_latest(self, batch: DataFrame, order_col: str) -> None:
        """Merge readings: of each key's rows, old and new, the one with the greatest ``order_col`` stays."""
        self._merge(batch, order_col)

    def replace(self, batch: DataFrame) -> None:
        """Merge results: each key of ``batch`` (one row a key) takes the place of the key's old row."""
        self._merge(batch.withColumn("_new", F.lit(1)), "_new")

    def _merge(self, batch: DataFrame, order_col: str) -> None:
        batch = batch.persist()  # read twice: for the parts it touches and for its rows
        try:
            touched = [r[0] for r in batch.select(self.part.cast("string")).distinct().collect()]
            if not touched:
                return
            before = self.parts()
            old = [before[f"part={p}"] for p in touched if f"part={p}" in before]
            rows = batch
            if old:
                current = self.spark.read.parquet(*old)
                current = current.withColumn("_new", F.lit(0)) if order_col == "_new" else current
                rows = current.unionByName(batch)
            merged = latest_per_key(rows, self.keys, order_col).drop("_new").withColumn("part", self.part.cast("string"))
            version = max((int(name[2:]) for name in self._names("v=*")), default=-1) + 1
            merged.repartition("part").write.partitionBy("part").parquet(f"{self.root}/v={version}")
        finally:
            batch.unpersist()
        after = self.parts()
        self._drop_unused({*before.values(), *after.values()})
        self._written.update(f"{self.root}/v={version}/part={p}" for p in touched)

    def _drop_unused(self, in_use: set[str]) -> None:
        """Remove parts that this object wrote and that were already replaced before the last merge, so
        that whoever reads the table as it stood then still finds its files."""
        for folder in self._written - in_use:
            fs, path = file_system(self.spark, folder)
            fs.delete(path, True)
            self._written.discard(folder)
