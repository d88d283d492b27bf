"""Run one job from the command line and write its result as Parquet.

    spark-submit --py-files quayside.zip quayside/__main__.py worker_scorecard /data/pool --out /data/reports/card
    python -m quayside shift_call_list /data/pool --out /tmp/calls

Jobs are the functions of :mod:`quayside.plans` that take ``(spark, root)``;
``--arg name=value`` passes further keyword arguments (dates as
``YYYY-MM-DD``, months as ``YYYY-MM``, whole numbers as numbers).
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import re
import sys

from pyspark.sql import SparkSession

from quayside.plans import analytics, attendance, ingest, payroll, rotation, scorecard, streams, stretches

MODULES = (scorecard, rotation, attendance, analytics, ingest, payroll, streams, stretches)


def jobs() -> dict:
    """Every plan function taking ``(spark, root)``, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "root"]:
                found[name] = fn
    return found


def parse_value(text: str):
    """A command-line value as a date, a (year, month), a whole number, text, or a list of these with commas."""
    if "," in text:
        return [parse_value(part) for part in text.split(",") if part]
    if re.fullmatch(r"\d{4}-\d{2}-\d{2}", text):
        return dt.date.fromisoformat(text)
    if re.fullmatch(r"\d{4}-\d{2}", text):
        year, month = text.split("-")
        return (int(year), int(month))
    if re.fullmatch(r"-?\d+", text):
        return int(text)
    return text


def main(argv: list[str] | None = None) -> int:
    """Run one job; returns the process exit code."""
    available = jobs()
    parser = argparse.ArgumentParser(prog="quayside", description="Run one quayside job.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("root", help="folder holding <table>.parquet for every table")
    parser.add_argument("--out", help="write the result here as Parquet (a new folder)")
    parser.add_argument("--arg", action="append", default=[], help="extra keyword argument, name=value")
    args = parser.parse_args(argv)
    kwargs = dict(item.split("=", 1) for item in args.arg)
    spark = SparkSession.builder.appName(f"quayside-{args.job}").getOrCreate()
    result = available[args.job](spark, args.root, **{k: parse_value(v) for k, v in kwargs.items()})
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        print(f"{args.job}: {result.count()} rows; columns {', '.join(result.columns)}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
