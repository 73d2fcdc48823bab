"""Column expressions shared by the operators.

All are built-in Spark expressions, so they stay inside whole-stage code
generation; none needs a Python UDF.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The two characters the source export writes for a missing value.
NULL_MARKER = "\\N"

# Points for finishing orders 1 to 10 under the fixed modern scoring table.
MODERN_POINTS = (25, 18, 15, 12, 10, 8, 6, 4, 2, 1)

# Substrings that mark a failure status, matched ignoring letter case.
FAILURE_KEYWORDS = ("accident", "disqualified", "engine", "gearbox", "suspension",
                    "retired", "did not finish")

# statusId of a classified finisher on the lead lap.
FINISHED_STATUS_ID = 1


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(first: str | Column = "forename", last: str | Column = "surname") -> Column:
    """Forename, one space, surname, exactly as stored; null when either is null."""
    return F.concat(col(first), F.lit(" "), col(last))


def whole_number(c: str | Column, type_: str = "int") -> Column:
    """Text holding a whole number as ``type_``; null for the marker or any other text.

    Leading and trailing spaces are ignored.  Numeric input columns are first
    rendered as text, so the same expression serves raw and typed tables.
    """
    text = F.trim(col(c).cast("string"))
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast(type_))


def classified_win(order: str | Column = "positionOrder",
                   position: str | Column = "position") -> Column:
    """True for a race win -- finishing order 1 and a position that is the number 1.

    Never null: an unclassified first place (position marker) is not a win.
    """
    return F.coalesce((col(order) == 1) & (whole_number(position) == 1), F.lit(False))


def unmark(c: str | Column) -> Column:
    """A text column with the null marker turned into null."""
    c = col(c)
    return F.when(c == F.lit(NULL_MARKER), F.lit(None).cast("string")).otherwise(c)


def lookup_points(order: str | Column = "positionOrder",
                  table: Sequence[int] = MODERN_POINTS) -> Column:
    """Points of a finishing order under ``table`` (order 1 scores ``table[0]``), else 0."""
    order = col(order)
    if not table:
        return F.lit(0)
    points = F.array(*[F.lit(int(p)) for p in table])
    return F.when(order.between(1, len(table)),
                  F.element_at(points, order.cast("int"))).otherwise(F.lit(0))


def is_failure(status: str | Column = "status",
               keywords: Sequence[str] = FAILURE_KEYWORDS) -> Column:
    """True when the status text contains any keyword, ignoring letter case."""
    text = F.lower(col(status))
    cond = F.lit(False)
    for kw in keywords:
        cond = cond | text.contains(kw.lower())
    return F.coalesce(cond, F.lit(False))


def half_up_div(num: str | Column, den: str | Column, scale: int = 2) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` places, as decimal(20, scale).

    The quotient is taken in decimal(38, 18) from a decimal(20, 0) numerator
    and a decimal(19, 0) denominator, so it is exact to 18 places before the
    final rounding; integer counts and sums of any realistic size round
    exactly as the exact quotient would.  A zero denominator gives null.
    """
    n = col(num).cast("decimal(20,0)")
    d = col(den).cast("decimal(19,0)")
    q = F.when(d != 0, n / d)
    return F.round(q, scale).cast(f"decimal(20,{scale})")


def pct(part: str | Column, whole: str | Column, scale: int = 2) -> Column:
    """``100 * part / whole`` rounded half-up, decimal(20, scale)."""
    return half_up_div(col(part) * F.lit(100), whole, scale)


def mean_seconds(sum_ms: str | Column, count: str | Column) -> Column:
    """Mean of millisecond values given their sum and count, in seconds to 3 places."""
    return half_up_div(sum_ms, col(count) * F.lit(1000), 3)


def ms_to_seconds(ms: str | Column) -> Column:
    """Whole milliseconds as seconds, decimal(20,3) (exact)."""
    return (col(ms).cast("decimal(20,0)") / F.lit(1000)).cast("decimal(20,3)")
