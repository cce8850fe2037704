"""Compare a Spark result with a DuckDB reference query as multisets."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb
import pandas as pd

TABLES = ("lines_2009_2010", "lines_2010_2011", "bgnbd_params", "gamma_gamma_params")


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v, digits):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return round(float(v), digits)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, (pd.Timestamp,)):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, float):
        return round(v, digits)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def rows(df: pd.DataFrame, columns, digits: int) -> list[tuple]:
    out = []
    frame = df[list(columns)] if columns is not None else df
    for rec in frame.itertuples(index=False):
        out.append(tuple(_norm(v, digits) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def spark_rows(sdf, digits: int):
    pdf = sdf.toPandas()
    return pdf, rows(pdf, sdf.columns, digits)


def assert_same(sdf, data_dir: str, sql: str, digits: int = 6) -> None:
    pdf, got = spark_rows(sdf, digits)
    ref = duck(data_dir, sql)
    # Compared by position: DuckDB folds the case of names such as t and T.
    assert len(ref.columns) == len(sdf.columns), f"columns {list(ref.columns)} vs {sdf.columns}"
    want = rows(ref, None, digits)
    assert len(got) == len(want), f"row count {len(got)} != reference {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if g != w]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
