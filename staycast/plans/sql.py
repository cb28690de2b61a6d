"""Helpers for the reference SQL that states what each report returns.

The reports are written with the DataFrame API; each also has a plain SQL
statement of its result, written for DuckDB over views named like the tables
(``stays``, ``stays_redelivery``, ``hotel_weather``). Tests run both and
compare. The SQL is deliberately shaped differently from the Spark plans
(unions instead of explodes, subqueries instead of windows where possible).
"""

from __future__ import annotations


def day_sql(column: str) -> str:
    """DuckDB expression: the real ``yyyy-MM-dd`` day in trimmed text, else NULL."""
    return (
        f"TRY_CAST(regexp_extract({column}, "
        r"'^\s*([0-9]{4}-[0-9]{2}-[0-9]{2})\s*$', 1) AS DATE)"
    )


def time_sql(column: str) -> str:
    """DuckDB expression: the real ``yyyy-MM-dd HH:mm:ss`` time in trimmed text, else NULL."""
    return (
        f"TRY_CAST(regexp_extract({column}, "
        r"'^\s*([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})\s*$', 1) AS TIMESTAMP)"
    )
