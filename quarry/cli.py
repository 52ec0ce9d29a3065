"""Command line: run one job over a folder of tables and show or save its result.

    python -m quarry list
    python -m quarry run weather_first_months /data/tables --show 12
    spark-submit -m quarry run calls_by_type /data/tables --arg year=2017 --out /data/out/types --format parquet

Job names are the ``(spark, root)`` runners of ``quarry.plans`` and ``quarry.streaming``; the first
word of the name selects the dataset module. ``--arg name=value`` passes keyword arguments (numbers
are converted). Under ``spark-submit`` the session comes from the submission; ``--local N`` starts a
local session with N cores instead.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quarry.session import local_session

# Modules holding runners, searched in this order.
RUNNER_MODULES = (
    "quarry.plans.candy",
    "quarry.plans.trips",
    "quarry.plans.calls",
    "quarry.plans.devices",
    "quarry.plans.flights",
    "quarry.plans.staff",
    "quarry.plans.weather",
    "quarry.streaming.devices",
    "quarry.streaming.ingest",
)


def _is_runner(fn: object) -> bool:
    if not inspect.isfunction(fn):
        return False
    params = list(inspect.signature(fn).parameters)
    return params[:2] == ["spark", "root"]


def runners() -> dict[str, Callable[..., DataFrame]]:
    """Every job runner by name."""
    found: dict[str, Callable[..., DataFrame]] = {}
    for module_name in RUNNER_MODULES:
        module = importlib.import_module(module_name)
        prefix = module_name.rsplit(".", 1)[-1]
        for name, fn in vars(module).items():
            if name.startswith(prefix) and _is_runner(fn) and fn.__module__ == module_name:
                found[name] = fn
    return found


def _value(text: str):
    """A number when the text is one in canonical form (``2017``, ``0.5``); otherwise the text itself,
    so codes with leading zeros such as ``0301`` stay text."""
    for convert in (int, float):
        try:
            value = convert(text)
        except ValueError:
            continue
        if str(value) == text:
            return value
    return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="quarry", description="Run a quarry job over a folder of tables.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list job names")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("root", help="folder holding <table>.parquet files")
    run.add_argument("--arg", action="append", default=[], help="keyword argument name=value")
    run.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    run.add_argument("--out", help="folder to write the result to")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    run.add_argument("--local", type=int, help="start a local session with this many cores")
    args = parser.parse_args(argv)

    jobs = runners()
    if args.command == "list":
        for name in sorted(jobs):
            doc = (inspect.getdoc(jobs[name]) or "").split("\n")[0]
            print(f"{name:40s} {doc}")
        return
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'quarry list'")
    kwargs = {}
    for item in args.arg:
        key, _, value = item.partition("=")
        kwargs[key] = _value(value)
    spark = local_session(args.local) if args.local else SparkSession.builder.getOrCreate()
    result = jobs[args.job](spark, args.root, **kwargs)
    if args.out:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer.option("header", "true").csv(args.out)
        else:
            getattr(writer, args.format)(args.out)
    else:
        result.show(args.show, truncate=False)
