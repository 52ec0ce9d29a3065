"""Shared folders: read from the session, never replaced once set; fresh folders never collide."""

from __future__ import annotations

import pytest

from quarry.session import checkpoint_root, ensure_checkpoint_dir, fresh_dir, shared_root
from quarry.sources import files


def test_shared_root_is_the_configured_checkpoint_folder(spark, scratch):
    assert checkpoint_root(spark).endswith("checkpoints")
    assert shared_root(spark) == checkpoint_root(spark)
    before = spark.sparkContext.getCheckpointDir()
    ensure_checkpoint_dir(spark)
    assert spark.sparkContext.getCheckpointDir() == before


def test_fresh_folders_are_unique_and_under_the_shared_root(spark):
    a, b = fresh_dir(spark, "job"), fresh_dir(spark, "job")
    assert a != b
    assert a.startswith(shared_root(spark)) and b.startswith(shared_root(spark))


def test_concurrent_writes_return_every_read_back_and_raise_failures(spark, fresh):
    df = spark.range(10).withColumnRenamed("id", "n")
    out = files.write_all(
        {
            "parquet": lambda: files.sink_parquet(df, f"{fresh}/p"),
            "csv": lambda: files.sink_csv(df, f"{fresh}/c"),
        }
    )
    assert {k: v.count() for k, v in out.items()} == {"parquet": 10, "csv": 10}

    def broken():
        raise RuntimeError("write failed")

    with pytest.raises(RuntimeError, match="write failed"):
        files.write_all({"ok": lambda: files.sink_parquet(df, f"{fresh}/q"), "bad": broken})
