"""Comparing a Spark result with a DuckDB result as multisets of rows."""

import math

import pandas as pd


def spark_rows(df) -> pd.DataFrame:
    return df.toPandas()


def duck_rows(con, sql: str) -> pd.DataFrame:
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if not isinstance(v, (list, tuple, dict)) and not hasattr(v, "__len__") and pd.isna(v):
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "item"):
        return v.item()
    return v


def assert_same_rows(left: pd.DataFrame, right: pd.DataFrame, keys: list[str], rel: float = 1e-9,
                     abs_tol: float = 1e-9):
    assert list(left.columns) == list(right.columns), (list(left.columns), list(right.columns))
    assert len(left) == len(right), f"row counts differ: {len(left)} vs {len(right)}"
    cols = list(left.columns)
    lrows = sorted((tuple(_norm(x) for x in r) for r in left[cols].itertuples(index=False)), key=repr)
    rrows = sorted((tuple(_norm(x) for x in r) for r in right[cols].itertuples(index=False)), key=repr)
    if keys:
        idx = [cols.index(k) for k in keys]
        lrows.sort(key=lambda r: tuple(repr(r[i]) for i in idx))
        rrows.sort(key=lambda r: tuple(repr(r[i]) for i in idx))
    for a, b in zip(lrows, rrows):
        for c, x, y in zip(cols, a, b):
            if isinstance(x, float) and isinstance(y, (float, int)) and y is not None:
                assert math.isclose(x, float(y), rel_tol=rel, abs_tol=abs_tol), (c, a, b)
            else:
                assert x == y, (c, a, b)
