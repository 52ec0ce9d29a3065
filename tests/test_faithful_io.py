"""Reads and writes that must not lose or change anything."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from quarry.operators.graph import pagerank
from quarry.plans import calls, flights
from quarry.session import shared_root
from quarry.sources import files, jdbc


@pytest.mark.parametrize("single", [False, True])
def test_csv_keeps_every_text(spark, fresh, single):
    # Made-up texts that CSV readers like to change.
    texts = [" 1234 ", "", None, "a\nb", 'say "x, y"', "back\\slash", "\\", '"']
    rows = [(i, t) for i, t in enumerate(texts)]
    back = files.sink_csv(spark.createDataFrame(rows, "id int, text string"), os.path.join(fresh, "csv"), single_file=single)
    assert sorted(tuple(r) for r in back.collect()) == rows


def test_a_large_file_without_line_breaks_is_read_by_many_tasks(spark, fresh):
    rows = spark.range(20_000).selectExpr("id", "concat('text ', id) as text")
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50k")
    try:
        back = files.sink_csv_single(rows, os.path.join(fresh, "csv"), line_breaks=False)
        assert back.select(F.spark_partition_id()).distinct().count() > 4
        assert back.exceptAll(rows).isEmpty() and back.count() == 20_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)


class Reader:
    """Stands in for a session and its readers: records the options of each load."""

    def __init__(self, loads):
        self.loads, self.given = loads, {}

    @property
    def read(self):
        return Reader(self.loads)

    def format(self, _):
        return self

    def option(self, key, value):
        return self.options(**{key: value})

    def options(self, **given):
        self.given |= given
        return self

    def load(self):
        self.loads.append(self.given)
        return self

    def first(self):
        return (1, 80)


def test_parallel_table_read_has_its_own_options():
    loads = []
    conn = jdbc.JdbcConnection("jdbc:mysql://db.example/staff", "reader", "made-up")
    jdbc.scan_jdbc_table(Reader(loads), conn, "employees", "emp_no", num_partitions=4)
    bounds, table = loads
    assert "query" in bounds and "dbtable" not in bounds
    assert "query" not in table and table["dbtable"] == "employees"
    assert (table["lowerBound"], table["upperBound"], table["numPartitions"]) == ("1", "81", "4")


def test_pagerank_settles_near_damping_one(spark):
    edges = spark.createDataFrame([("A", "B"), ("B", "A"), ("B", "C"), ("C", "B")], "src string, dst string")
    ranks = {r["node"]: r["pagerank"] for r in pagerank(edges, damping=0.5, tol=1e-4).collect()}
    assert ranks["A"] == pytest.approx(0.5 / 3 + 0.25 * ranks["B"], abs=1e-3)
    with pytest.raises(ValueError):
        pagerank(edges, damping=1.0)


def test_catalog_table_is_replaced_under_its_name(spark, tiny):
    first = calls.calls_catalog_table(spark, tiny, name="calls_by_name").count()
    assert calls.calls_catalog_table(spark, tiny, name="calls_by_name").count() == first
    assert spark.table("calls_by_name").count() == first
    assert spark.catalog.getTable("calls_by_name").tableType == "MANAGED"


def test_window_view_takes_another_airport(spark, tiny):
    view = flights.flights_window_view(spark, tiny, "other_window", origin="SFO", start="0101", end="1231")
    assert {r["origin"] for r in view.select("origin").distinct().collect()} == {"SFO"}


def test_cluster_needs_a_shared_folder():
    class Session:
        class conf:
            get = staticmethod(lambda key, default=None: {"spark.sql.warehouse.dir": "file:/w", "spark.master": "yarn"}.get(key, default))

        class sparkContext:
            getCheckpointDir = staticmethod(lambda: None)

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(Session)
