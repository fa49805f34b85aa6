"""Exact decimal arithmetic helpers.

Spark's ``avg`` of a decimal keeps only four extra places and then rounds, so
rounding its result again can land on the wrong side of a half. Dividing the
exact decimal sum by the count keeps at least sixteen places, which is exact
for any realistic group size, and ``round`` on decimals rounds half away from
zero. Money is never converted to double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_mean(col: Column | str) -> Column:
    """Mean of the non-null values of a decimal column, before rounding."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c) / F.count(c).cast("decimal(20,0)")


def round_to(col: Column, scale: int, precision: int) -> Column:
    """Round half away from zero to ``scale`` places as decimal(precision, scale)."""
    return F.round(col, scale).cast(f"decimal({precision},{scale})")


def ratio_percent(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` of two counts; fails when ``whole`` is 0.

    Eighteen digits leave the quotient sixteen decimal places, so that rounding
    it later is the only rounding that shows.
    """
    return part.cast("decimal(18,0)") * F.lit(100) / whole.cast("decimal(18,0)")
