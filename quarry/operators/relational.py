"""Relational building blocks that Spark has no single call for."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Exactly one row per key: the one greatest in ``order`` (later fields break ties).

    A single ``max`` of a struct whose leading fields are ``order``; it
    aggregates partially before the shuffle, so a key holding a large share of
    the rows costs no more than any other.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in [*order, *rest]])).alias("_best")
    return (df.groupBy(*keys).agg(best)
              .select(*keys, *[F.col(f"_best.{c}").alias(c) for c in [*order, *rest]])
              .select(*df.columns))


def top_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows of each group in ``order``.

    Spark plans the row-number filter as a ``WindowGroupLimit`` that keeps only
    ``n`` rows per group before and after the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def rows_at_group_max(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    """Rows equal to their group's maximum of ``col``; ties are all kept."""
    top = df.groupBy(*keys).agg(F.max(col).alias("_max"))
    return (df.join(top, list(keys)).where(F.col(col) == F.col("_max")).drop("_max"))
