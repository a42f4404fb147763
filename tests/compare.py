"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import json
import math

import duckdb
import pandas as pd

TABLE_NAMES = ["sensors", "packet_log", "frames", "accounts", "uploads", "model_replies",
               "result_reads", "auth_requests"]


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLE_NAMES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v, json_col: bool):
    if v is None or v is pd.NA or (isinstance(v, float) and math.isnan(v)):
        return None
    if v is pd.NaT:
        return None
    if json_col and isinstance(v, str):
        try:
            return json.dumps(json.loads(v), sort_keys=True)
        except ValueError:
            return v
    if hasattr(v, "asDict"):
        v = v.asDict(recursive=True)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return json.dumps([_norm(x, False) for x in v], sort_keys=True, default=str)
    if isinstance(v, dict):
        return json.dumps({k: _norm(x, False) for k, x in v.items()}, sort_keys=True, default=str)
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return int(v) if v.is_integer() and abs(v) < 2 ** 63 else round(v, 9)
    if isinstance(v, int):
        return v
    if hasattr(v, "isoformat"):
        return str(pd.Timestamp(v).date())
    return v


def rows(df: pd.DataFrame, columns: list[str], json_cols=()) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v, c in json_cols) for v, c in zip(rec, columns)))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, root: str, sql: str, json_cols=()) -> int:
    got = spark_df.toPandas()
    want = duck(root, sql)
    cols = list(got.columns)
    assert sorted(cols) == sorted(want.columns), (cols, list(want.columns))
    a, b = rows(got, cols, json_cols), rows(want, cols, json_cols)
    if a != b:
        sa, sb = set(a), set(b)
        raise AssertionError(f"{len(a)} vs {len(b)} rows; only spark: {list(sa - sb)[:3]}; "
                             f"only sql: {list(sb - sa)[:3]}")
    return len(a)
