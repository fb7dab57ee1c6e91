"""Compare a Spark result with cross-check SQL run by DuckDB over the same Parquet tables."""

import datetime as dt
import decimal
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else None
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, np.generic):
        return _norm(v.item())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return decimal.Decimal(v).normalize()
    if isinstance(v, float):
        return decimal.Decimal(repr(v)).normalize()
    return v


def rows(df: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is not None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same(spark_df, folder: str, sql: str, columns=None):
    """Spark rows equal the SQL rows as multisets, column by column."""
    columns = list(columns or spark_df.columns)
    got = spark_df.select(*columns).toPandas()
    want = duck(folder, sql)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    g = sorted(rows(got, columns), key=_key)
    w = sorted(rows(want, columns), key=_key)
    for a, b in zip(g, w):
        assert a == b, f"\nspark: {dict(zip(columns, a))}\nsql:   {dict(zip(columns, b))}"
