"""Small builders for the DuckDB SQL texts kept beside each job.

The SQL texts are written for DuckDB, whose decimal division returns a
double. To state exact half-up rounding there, means of non-negative decimals
are computed with 128-bit integers.
"""

from __future__ import annotations


def exact_mean_sql(x: str, in_scale: int, out_scale: int, precision: int) -> str:
    """Mean of non-negative decimal ``x`` (scale ``in_scale``), rounded half up."""
    up = 10 ** max(out_scale - in_scale, 0)
    down = 10 ** max(in_scale - out_scale, 0)
    total = f"sum(CAST({x} * {10 ** in_scale} AS HUGEINT))"
    n = f"count({x})"
    units = f"((2 * {total} * {up} + {n} * {down}) // (2 * {n} * {down}))"
    step = f"0.{'0' * (out_scale - 1)}1" if out_scale else "1"
    return f"CAST(CAST({units} AS DECIMAL(38,0)) * {step} AS DECIMAL({precision},{out_scale}))"
