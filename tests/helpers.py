"""Comparison helpers: results as sorted multisets of normalised rows."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame


def norm(value, digits: int = 6):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return f"{value:.{digits}f}"
    if value is None:
        return "<null>"
    return str(value)


def bag(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(tuple(norm(v) for v in row) for row in rows)


def spark_bag(df: DataFrame, columns: Sequence[str] | None = None) -> list[tuple]:
    cols = list(columns or df.columns)
    return bag(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def duck_bag(con, sql: str, columns: Sequence[str] | None = None) -> list[tuple]:
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    rows = rel.fetchall()
    if columns:
        idx = [names.index(c) for c in columns]
        rows = [tuple(r[i] for i in idx) for r in rows]
    return bag(rows)
