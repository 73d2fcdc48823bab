"""Fragments for the DuckDB SQL that checks each query.

The check SQL states what a query returns in the plainest form (joins,
GROUP BY, self joins instead of windows where that is clearer).  Rounding is
written in integer arithmetic so that DuckDB and Spark agree digit for digit.
"""

from __future__ import annotations

from collections.abc import Sequence

from .columns import FAILURE_KEYWORDS, MODERN_POINTS


def half_up(num: str, den: str, scale: int = 2) -> str:
    """SQL for ``num / den`` rounded half away from zero, as DECIMAL(20, scale)."""
    f = 10 ** scale
    return (f"CAST(sign({num}) * ((2 * abs({num}) * {f} + ({den})) // (2 * ({den}))) "
            f"/ {f}.0 AS DECIMAL(20,{scale}))")


def pct(part: str, whole: str) -> str:
    return half_up(f"100 * ({part})", whole, 2)


def mean_seconds(sum_ms: str, count: str) -> str:
    return half_up(sum_ms, f"1000 * ({count})", 3)


def seconds(ms: str) -> str:
    return f"CAST({ms} / 1000.0 AS DECIMAL(20,3))"


def lookup_points(order: str = "positionOrder", table: Sequence[int] = MODERN_POINTS) -> str:
    arms = " ".join(f"WHEN {i} THEN {p}" for i, p in enumerate(table, start=1))
    return f"(CASE {order} {arms} ELSE 0 END)"


def failure(status: str = "status", keywords: Sequence[str] = FAILURE_KEYWORDS) -> str:
    return "(" + " OR ".join(f"lower({status}) LIKE '%{kw}%'" for kw in keywords) + ")"


def whole_number(text: str, type_: str = "INTEGER") -> str:
    return (f"(CASE WHEN regexp_full_match(trim({text}), '[+-]?[0-9]+') "
            f"THEN TRY_CAST(trim({text}) AS {type_}) END)")


def name(alias: str = "d") -> str:
    return f"({alias}.forename || ' ' || {alias}.surname)"


LAST_RACES = "(SELECT year, max(raceId) AS last_raceId FROM races GROUP BY year)"
