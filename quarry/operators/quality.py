"""Row rules, key uniqueness and foreign keys, enforced by jobs.

Parquet tables keep no constraints, so jobs check them before writing:
``rule_violations`` for NOT NULL / CHECK style rules (a rule that evaluates to
null passes, as a CHECK does), ``duplicate_keys`` for primary and unique keys,
``orphans`` for foreign keys. The ``require_*`` forms raise with a sample of
the offending keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class ConstraintViolation(ValueError):
    """A table breaks one of its declared rules."""


def rule_violations(df: DataFrame, key_cols: Sequence[str],
                    rules: dict[str, Column]) -> DataFrame:
    """One row per (key..., rule) for each rule a row breaks.

    ``rules`` maps a rule name to the condition a good row satisfies; a null
    condition counts as satisfied.
    """
    broken = F.array_compact(F.array(*[
        F.when(~F.coalesce(cond, F.lit(True)), F.lit(name))
        for name, cond in rules.items()]))
    return (df.select(*key_cols, F.explode(broken).alias("rule")))


def first_failure(rules: dict[str, Column]) -> Column:
    """Name of the first rule (in dict order) a row breaks, else null."""
    out = None
    for name, cond in rules.items():
        test = ~F.coalesce(cond, F.lit(True))
        out = F.when(test, F.lit(name)) if out is None else out.when(test, F.lit(name))
    return out if out is not None else F.lit(None).cast("string")


def duplicate_keys(df: DataFrame, keys: Sequence[str], primary: bool = True) -> DataFrame:
    """Keys that occur more than once.

    With ``primary`` a null in any key column is itself a violation (reported
    with count 0); for a UNIQUE key, nulls never collide.
    """
    any_null = F.greatest(*[F.col(k).isNull() for k in keys]) if len(keys) > 1 \
        else F.col(keys[0]).isNull()
    dup = (df.where(~any_null).groupBy(*keys).count().where(F.col("count") > 1))
    if primary:
        nulls = df.where(any_null).select(*keys).limit(1).withColumn("count", F.lit(0).cast("long"))
        dup = dup.unionByName(nulls)
    return dup


def orphans(child: DataFrame, parent: DataFrame, child_keys: Sequence[str],
            parent_keys: Sequence[str] | None = None) -> DataFrame:
    """Child rows whose non-null foreign key has no parent row."""
    parent_keys = list(parent_keys or child_keys)
    p = parent.select(*[F.col(pk).alias(ck) for pk, ck in zip(parent_keys, child_keys)]).distinct()
    nonnull = child
    for ck in child_keys:
        nonnull = nonnull.where(F.col(ck).isNotNull())
    return nonnull.join(p, list(child_keys), "left_anti")


def _raise_if_any(df: DataFrame, message: str) -> None:
    sample = df.limit(5).collect()
    if sample:
        raise ConstraintViolation(f"{message}: {[tuple(r) for r in sample]}")


def require_unique(df: DataFrame, keys: Sequence[str], table: str, primary: bool = True) -> None:
    _raise_if_any(duplicate_keys(df, keys, primary), f"{table}: duplicate key {list(keys)}")


def require_foreign_key(child: DataFrame, parent: DataFrame, child_keys: Sequence[str],
                        parent_keys: Sequence[str] | None, table: str) -> None:
    _raise_if_any(orphans(child, parent, child_keys, parent_keys).select(*child_keys),
                  f"{table}: foreign key {list(child_keys)} has no parent")


def require_rules(df: DataFrame, key_cols: Sequence[str], rules: dict[str, Column],
                  table: str) -> None:
    _raise_if_any(rule_violations(df, key_cols, rules), f"{table}: rule broken")
