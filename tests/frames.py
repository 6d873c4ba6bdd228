"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import math

import duckdb
import pandas as pd


def duck(tables_dir: str, sql: str, tables: tuple[str, ...]) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.astype("datetime64[us]")
    return out


def _key(v):
    if v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NaT:
        return (0, "")
    if isinstance(v, float):
        return (1, round(v, 6))
    return (1, str(v))


def rows(df: pd.DataFrame) -> list[tuple]:
    d = _norm(df)
    d = d.astype(object).where(d.notna(), None)
    return sorted((tuple(r) for r in d.itertuples(index=False)), key=lambda r: tuple(_key(v) for v in r))


def same_rows(spark_df, duck_df: pd.DataFrame, rel: float = 1e-9) -> None:
    a = spark_df.toPandas()
    assert list(a.columns) == list(duck_df.columns), (list(a.columns), list(duck_df.columns))
    ra, rb = rows(a), rows(duck_df)
    assert len(ra) == len(rb), f"{len(ra)} rows against {len(rb)}"
    for x, y in zip(ra, rb):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert math.isclose(u, v, rel_tol=rel, abs_tol=1e-9), (x, y)
            else:
                assert u == v, (x, y)
