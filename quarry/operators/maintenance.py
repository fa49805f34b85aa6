"""Next-snapshot operators: upsert, keyed update, change capture, deletes.

Each takes the current snapshot(s) and returns the next, which the caller
writes as a new version (``quarry.sources.store.commit``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.quality import ConstraintViolation


def require_single_source_rows(source: DataFrame, keys: Sequence[str]) -> None:
    dup = source.groupBy(*keys).count().where(F.col("count") > 1).limit(5).collect()
    if dup:
        raise ConstraintViolation(f"batch names a key twice: {[tuple(r)[:-1] for r in dup]}")


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str],
           columns: Sequence[str] | None = None) -> DataFrame:
    """Insert source rows with new keys; for existing keys replace ``columns``.

    Inserted rows take every column the source has; matched rows change only
    ``columns``, and source nulls do overwrite (a presence flag marks matched
    rows). A key that occurs twice in ``source`` fails the job.
    """
    require_single_source_rows(source, keys)
    cols = list(columns or [c for c in target.columns if c not in keys])
    carried = [c for c in source.columns if c not in keys and c in target.columns]
    s = source.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in carried]).withColumn("_hit", F.lit(True))
    joined = target.withColumn("_was", F.lit(True)).join(s, list(keys), "full_outer")
    out = []
    for c in target.columns:
        if c in keys:
            out.append(F.col(c))
        elif c in cols and c in carried:
            out.append(F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        elif c in carried:
            out.append(F.when(F.col("_was").isNull(), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def update_where(df: DataFrame, cond: Column, assignments: dict[str, Column]) -> DataFrame:
    """Apply ``assignments`` where ``cond`` holds; every expression sees the old row."""
    hit = F.coalesce(cond, F.lit(False))
    return df.withColumns({c: F.when(hit, e).otherwise(F.col(c)) for c, e in assignments.items()})


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    return df.where(~F.coalesce(cond, F.lit(False)))


def capture_changes(old: DataFrame, new: DataFrame, keys: Sequence[str],
                    watched: Sequence[str]) -> DataFrame:
    """New rows that were inserted or whose watched columns changed (nulls compare as values)."""
    o = old.select(*keys, *[F.col(c).alias(f"_old_{c}") for c in watched]).withColumn("_was", F.lit(True))
    j = new.join(o, list(keys), "left")
    changed = F.col("_was").isNull()
    for c in watched:
        changed = changed | ~F.col(c).eqNullSafe(F.col(f"_old_{c}"))
    return j.where(changed).select(*new.columns)


def delete_cascade(parent: DataFrame, children: dict[str, tuple[DataFrame, str]],
                   parent_key: str, cond: Column) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Delete parents matching ``cond`` and every child row that refers to one."""
    gone = parent.where(F.coalesce(cond, F.lit(False))).select(F.col(parent_key).alias("_k")).distinct()
    kept = parent.join(gone.withColumnRenamed("_k", parent_key), parent_key, "left_anti")
    out = {}
    for name, (child, fk) in children.items():
        out[name] = child.join(gone, child[fk] == gone["_k"], "left_anti")
    return kept, out


def delete_restrict(parent: DataFrame, children: dict[str, tuple[DataFrame, str]],
                    parent_key: str, cond: Column) -> tuple[DataFrame, DataFrame]:
    """(new parent, blockers): nothing is deleted if any matching parent is referenced."""
    gone = parent.where(F.coalesce(cond, F.lit(False))).select(F.col(parent_key).alias("_k")).distinct()
    blockers = None
    for name, (child, fk) in children.items():
        b = (child.join(gone, child[fk] == gone["_k"], "left_semi")
                  .select(F.lit(name).alias("child"), F.col(fk).alias("parent_key")).distinct())
        blockers = b if blockers is None else blockers.unionByName(b)
    if blockers is not None and blockers.limit(1).count() > 0:
        return parent, blockers
    kept = parent.join(gone.withColumnRenamed("_k", parent_key), parent_key, "left_anti")
    empty = parent.sparkSession.createDataFrame([], "child string, parent_key string")
    return kept, blockers if blockers is not None else empty
