"""Comparing a Spark result with a DuckDB result as multisets of normalised rows."""

import datetime as dt
import decimal
import math
from collections import Counter

import numpy as np
import pandas as pd


def normalise(v, digits: int = 6):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(normalise(x, digits) for x in list(v))
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, decimal.Decimal, float)):
        f = float(v)
        if math.isnan(f):
            return None
        return round(f, digits)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.timedelta):
        return v.total_seconds()
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day).isoformat()
    return v


def rows_of(pdf: pd.DataFrame, columns, digits: int = 6) -> Counter:
    out = Counter()
    for rec in pdf[list(columns)].itertuples(index=False, name=None):
        out[tuple(normalise(x, digits) for x in rec)] += 1
    return out


def assert_same_rows(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, columns=None, digits=6):
    columns = list(columns or duck_pdf.columns)
    missing = [c for c in columns if c not in spark_pdf.columns]
    assert not missing, f"columns missing from the Spark result: {missing}"
    a = rows_of(spark_pdf, columns, digits)
    b = rows_of(duck_pdf, columns, digits)
    if a != b:
        only_a = list((a - b).items())[:5]
        only_b = list((b - a).items())[:5]
        raise AssertionError(
            f"results differ ({sum(a.values())} vs {sum(b.values())} rows)\n"
            f"only in Spark: {only_a}\nonly in DuckDB: {only_b}"
        )
