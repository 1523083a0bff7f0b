"""Compare a Spark job with reference SQL run by DuckDB over the same parquet tables."""

import math

import duckdb
import numpy as np
import pandas as pd

from fundloom.sources.tables import FUND_TABLES


def _scalar(v):
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if hasattr(v, "as_tuple") or isinstance(v, (int, float, np.integer, np.floating)):
        return round(float(v), 6)
    if hasattr(v, "year"):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return str(ts.date()) if ts == ts.normalize() else str(ts)
    return str(v)


def rows(df: pd.DataFrame, cols) -> list:
    return sorted((tuple(_scalar(v) for v in r) for r in df[cols].itertuples(index=False, name=None)), key=str)


def sql_frame(base: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in FUND_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{base}/{t}.parquet'")
    return con.execute(sql).df()


def assert_same(spark_df, base: str, sql: str) -> int:
    got = spark_df.toPandas()
    exp = sql_frame(base, sql)
    cols = list(got.columns)
    assert sorted(cols) == sorted(exp.columns)
    a, b = rows(got, cols), rows(exp, cols)
    assert len(a) == len(b)
    assert a == b
    return len(a)
