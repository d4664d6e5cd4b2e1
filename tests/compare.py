"""Comparison of a Spark result with a DuckDB result: same rows, doubles within a tolerance."""

from __future__ import annotations

import math

import pandas as pd


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            return v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def rows_of(df: pd.DataFrame, columns) -> list:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, "" if v is None else (round(v, 6) if isinstance(v, float) else str(v))) for v in row)


def same_rows(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-9):
    """Assert both frames hold the same multiset of rows (doubles compared with tolerance)."""
    cols = list(spark_pdf.columns)
    assert list(duck_pdf.columns) == cols, (list(duck_pdf.columns), cols)
    a = sorted(rows_of(spark_pdf, cols), key=_key)
    b = sorted(rows_of(duck_pdf, cols), key=_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    bad = []
    for ra, rb in zip(a, b):
        for c, x, y in zip(cols, ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    ok = x is None and y is None
                else:
                    ok = math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol)
            else:
                ok = x == y
            if not ok:
                bad.append((c, x, y, ra))
                break
        if len(bad) > 5:
            break
    assert not bad, f"{len(bad)}+ mismatching rows, first: {bad[:3]}"
