"""Surrogate keys: consecutive integer ids and stable UUIDs.

``assign_keys`` numbers rows 1, 2, ... in a total order without pulling the
table through one partition: the rows are range-partitioned on the order,
sorted within each range and checkpointed so the layout is fixed; every row's
position inside its range comes from ``monotonically_increasing_id``, and the
only value that reaches the driver is one row count per range (bounded by the
partition count, not by the data). Because the result is the global rank in
the given order, the same input always gets the same ids, whatever the range
boundaries turned out to be.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.session import checkpoint_dir

_ROW_BITS = 33


def assign_keys(df: DataFrame, order: list[Column | str], key_col: str = "id",
                start: int = 1, partitions: int | None = None) -> DataFrame:
    """Add ``key_col`` = ``start`` + rank of the row in ``order`` (ties must not occur)."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order)
                .sortWithinPartitions(*order)
                .checkpoint(eager=True))
    mid = F.monotonically_increasing_id()
    tagged = ranged.withColumns({
        "_range": F.shiftright(mid, _ROW_BITS),
        "_pos": mid.bitwiseAND(F.lit((1 << _ROW_BITS) - 1)),
    })
    counts = sorted((r["_range"], r["count"])
                    for r in tagged.groupBy("_range").count().collect())
    offsets, running = [], start
    for rng, cnt in counts:
        offsets.append((rng, running))
        running += cnt
    offsets_df = spark.createDataFrame(
        offsets, T.StructType([T.StructField("_range", T.LongType()),
                               T.StructField("_offset", T.LongType())]))
    return (tagged.join(F.broadcast(offsets_df), "_range")
                  .withColumn(key_col, (F.col("_offset") + F.col("_pos")).cast("long"))
                  .drop("_range", "_pos", "_offset"))


def stable_uuid(*cols: Column | str) -> Column:
    """A UUID-formatted string derived from the given natural key columns.

    The md5 of the key values as a JSON array (positional, so column names do
    not matter), laid out as 8-4-4-4-12 lower-case hex; recomputing a table
    yields the same ids.
    """
    h = F.md5(F.to_json(F.array(*[(F.col(c) if isinstance(c, str) else c).cast("string") for c in cols])))
    return F.concat_ws("-", h.substr(1, 8), h.substr(9, 4), h.substr(13, 4),
                       h.substr(17, 4), h.substr(21, 12))
