"""Compare a Spark result with a plain-SQL statement run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import glob
import os
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame


def duck_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    return v


def _key(row):
    return tuple((x is None, str(type(x)) if x is None else "", x if x is not None else 0) for x in row)


def normalise(rows, ordered=False):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return out if ordered else sorted(out, key=_key)


def assert_matches(df: DataFrame, root: str, sql: str, ordered: bool = False) -> None:
    columns, expected = duck_rows(root, sql)
    assert df.columns == columns, (df.columns, columns)
    got = normalise([tuple(r) for r in df.collect()], ordered)
    want = normalise(expected, ordered)
    assert len(got) == len(want), (len(got), len(want))
    if got != want:
        diff = [(g, w) for g, w in zip(got, want) if g != w][:5]
        raise AssertionError(f"rows differ, first differences: {diff}")
