"""Structured Streaming jobs over the event log and the order status log.

All jobs read Parquet files as they land (``readStream`` with a declared
schema), checkpoint their progress and stop when the files present have been
processed (``availableNow``), so the same code runs as a scheduled catch-up or
as a continuous stream.

* ``dedupe_logs``, ``daily_event_counts`` and ``quarterly_sink`` use
  ``foreachBatch``. Each
  micro-batch writes its rows under its own batch number (dynamic partition
  overwrite), so a batch replayed after a failure rewrites exactly its own
  rows. Rows already stored by earlier batches are removed by an anti-join
  restricted to the partitions the batch touches.
* ``current_status`` keeps the latest status per order in the state store
  (a streaming ``max`` of (time, status)) and merges each batch's changed
  orders into a table with one row per order, rewriting only the buckets of
  keys that they fall into.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.relational import latest_by
from quarry.plans.user_logs import QUARTERS, REJECTED, quarter_label
from quarry.sources.store import read_batches
from quarry.sources.tables import SCHEMAS

# How long rows may be late before a day's counts are called final.
LATENESS = dt.timedelta(hours=72)
# Share of a batch's rows that the stream has passed; the rest may be far ahead of it.
PASSED = 0.95
# Most files that one batch writes for a day or a quarter.
FILES_A_PART = 8


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream the files of table ``name`` (a file or a folder of parts) with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name]).option("basePath", tables_dir.rstrip("/"))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{tables_dir.rstrip('/')}/{name}.parque[t]")


def stream_folder(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream every Parquet file that lands in ``folder``."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def _run(writer, checkpoint: str, sink: str | None = None) -> None:
    writer = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    q = writer.start(sink) if sink else writer.start()
    q.awaitTermination()


# --------------------------------------------------------------------------- de-duplicated sink


def dedupe_logs(logs: DataFrame, sink: str, checkpoint: str) -> None:
    """Append each distinct log row once to ``sink`` (partitioned by log_date, batch_no).

    Event time cannot drive a watermark here: a few rows carry times days
    ahead of their neighbours and would expire the state for everything
    after them. The sink itself is the de-duplication state instead: a
    batch's rows are anti-joined with stored rows of the dates it touches.
    """
    def per_batch(batch: DataFrame, batch_no: int) -> None:
        with _kept(batch.dropDuplicates(["log_id"])) as rows:
            dates = [r.log_date for r in rows.select("log_date").distinct().collect()]
            _write_batch(_new_rows(spark, rows, sink, batch_no, "log_date", dates), sink, batch_no, ["log_date"])

    spark = logs.sparkSession
    _run(logs.writeStream.foreachBatch(per_batch), checkpoint)


def read_deduped(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(sink).select(*SCHEMAS["user_logs"].fieldNames())


# --------------------------------------------------------------------------- batch-keyed sinks


@contextmanager
def _kept(batch: DataFrame) -> Iterator[DataFrame]:
    """The batch, computed once however often it is used."""
    batch.persist()
    try:
        yield batch
    finally:
        batch.unpersist()


def _write_batch(df: DataFrame, path: str, batch_no: int, partition_by: list[str]) -> None:
    if partition_by:
        df = df.repartition(*partition_by, F.pmod(F.xxhash64("log_id"), F.lit(FILES_A_PART)))
    (df.withColumn("batch_no", F.lit(batch_no).cast("long"))
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by, "batch_no").parquet(path))


def _new_rows(spark: SparkSession, batch: DataFrame, path: str, batch_no: int, part_col: str,
              parts: list) -> DataFrame:
    """Rows of ``batch`` whose log_id no earlier batch stored in the touched partitions."""
    prior = read_batches(spark, path)
    if prior is None or not parts:
        return batch
    prior = prior.where(F.col(part_col).isin(parts) & (F.col("batch_no") < batch_no))
    return batch.join(prior.select("log_id").distinct(), "log_id", "left_anti")


def daily_event_counts(spark: SparkSession, logs: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Maintain ``out_dir/counts``: events and visitors per (log_date, event) over the stream.

    ``out_dir/positions`` notes how far in time each batch has come.
    """
    seen_path, counts_path = f"{out_dir}/seen", f"{out_dir}/counts"

    def per_batch(batch: DataFrame, batch_no: int) -> None:
        with _kept(batch.dropDuplicates(["log_id"]).select("log_id", "log_date", "event", "visitor_uuid", "datetime")) as rows:
            dates = [r.log_date for r in rows.select("log_date").distinct().collect()]
            if not dates:
                return
            fresh = _new_rows(spark, rows.drop("datetime"), seen_path, batch_no, "log_date", dates)
            _write_batch(fresh, seen_path, batch_no, ["log_date"])
            _write_batch(rows.agg(F.percentile_approx("datetime", PASSED).alias("position")), f"{out_dir}/positions", batch_no, [])
        seen = spark.read.parquet(seen_path).where(F.col("log_date").isin(dates))
        counts = seen.groupBy("log_date", "event").agg(
            F.count_distinct("log_id").alias("events"), F.count_distinct("visitor_uuid").alias("visitors"))
        (counts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
               .partitionBy("log_date").parquet(counts_path))

    _run(logs.writeStream.foreachBatch(per_batch), checkpoint)


def read_daily_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The counts, and whether they are ``final``: the stream is ``LATENESS`` past the end of the day.

    A row that comes even later, dated far from its neighbours, isn't lost: it still
    corrects its day.
    """
    position = spark.read.parquet(f"{out_dir}/positions").agg(F.max("position").alias("position"))
    end = F.date_add("log_date", 1).cast("timestamp_ntz") + F.lit(LATENESS)
    return spark.read.parquet(f"{out_dir}/counts").select(
        "log_date", "event", "events", "visitors", (end <= position.select("position").scalar()).alias("final"))


def quarterly_sink(spark: SparkSession, logs: DataFrame, out_dir: str, checkpoint: str,
                   quarters=QUARTERS) -> None:
    """Stream distinct log rows into ``out_dir/quarters/partition=...``; others to ``out_dir/quarantine``."""
    q_path, bad_path = f"{out_dir}/quarters", f"{out_dir}/quarantine"

    def per_batch(batch: DataFrame, batch_no: int) -> None:
        placed = batch.dropDuplicates(["log_id"]).withColumn("partition", quarter_label(F.col("log_date"), quarters))
        with _kept(placed) as rows:
            labels = [r.partition for r in rows.select("partition").distinct().collect() if r.partition]
            good = _new_rows(spark, rows.where(F.col("partition").isNotNull()), q_path, batch_no, "partition", labels)
            _write_batch(good, q_path, batch_no, ["partition"])
            bad = rows.where(F.col("partition").isNull()).drop("partition")
            prior_bad = read_batches(spark, bad_path)
            if prior_bad is not None:
                bad = bad.join(prior_bad.where(F.col("batch_no") < batch_no).select("log_id").distinct(),
                               "log_id", "left_anti")
            _write_batch(bad, bad_path, batch_no, [])

    _run(logs.writeStream.foreachBatch(per_batch), checkpoint)


def quarterly_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    kept = read_batches(spark, f"{out_dir}/quarters")
    bad = read_batches(spark, f"{out_dir}/quarantine")
    out = spark.createDataFrame([], "partition string, rows long")
    if kept is not None:
        out = out.unionByName(kept.groupBy("partition").agg(F.count(F.lit(1)).alias("rows")))
    if bad is not None:
        out = out.unionByName(bad.agg(F.count(F.lit(1)).alias("rows"))
                                 .select(F.lit(REJECTED).alias("partition"), "rows"))
    return out


# --------------------------------------------------------------------------- current status


def _newest(table: DataFrame) -> tuple[Column, int]:
    """The slot that holds the newest rows of a row's ``bucket`` (null where none does), and the highest version."""
    slots = (table.groupBy("bucket", "slot").agg(F.max("version").alias("version"))
             .groupBy("bucket").agg(F.max(F.struct("version", "slot")).alias("newest")).select("bucket", "newest.*").collect())
    by_bucket = F.create_map(*(F.lit(x) for r in slots for x in (r.bucket, r.slot))) if slots else F.lit(None).cast("map<int,int>")
    return F.try_element_at(by_bucket, F.col("bucket")), max((r.version for r in slots), default=0)


def current_status(spark: SparkSession, statuses: DataFrame, out_dir: str, checkpoint: str, buckets: int = 64) -> None:
    """Keep ``out_dir/current``: one row with the current status of every order.

    Orders are spread over ``buckets``, each with two slots. A batch merges its
    changed orders with the newest rows of their buckets and writes the result to
    the other slot. So a batch that fails half way leaves the rows it started from,
    merging it again changes nothing, and other buckets aren't touched. The number
    of buckets stays as first chosen.
    """
    latest = (statuses.groupBy("order_id")
                      .agg(F.max(F.struct("status_dt", "status_id")).alias("s"))
                      .select("order_id", F.col("s.status_id").alias("status_id"),
                              F.col("s.status_dt").alias("status_dt")))
    path = f"{out_dir}/current"

    def per_batch(batch: DataFrame, batch_no: int) -> None:
        bucket = F.pmod(F.xxhash64("order_id"), F.lit(buckets)).cast("int")
        with _kept(batch.withColumn("bucket", bucket)) as changed:
            touched = [r.bucket for r in changed.select("bucket").distinct().collect()]
            if not touched:
                return
            merged, slot, version = changed, F.lit(None), 0
            stored = read_batches(spark, path)
            if stored is not None:
                slot, version = _newest(stored)
                rows = stored.where(F.col("bucket").isin(touched) & (F.col("slot") == slot)).select(changed.columns)
                merged = latest_by(changed.unionByName(rows), ["bucket", "order_id"], ["status_dt", "status_id"])
            (merged.withColumns({"version": F.lit(version + 1), "slot": F.when(slot == 0, 1).otherwise(0)})
                   .repartition("bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                   .partitionBy("bucket", "slot").parquet(path))

    _run(latest.writeStream.outputMode("update").foreachBatch(per_batch), checkpoint)


def read_current_status(spark: SparkSession, out_dir: str) -> DataFrame:
    table = spark.read.parquet(f"{out_dir}/current")
    return table.where(F.col("slot") == _newest(table)[0]).select("order_id", "status_id", "status_dt")


# --------------------------------------------------------------------------- jobs over a tables folder


def _locations(spark: SparkSession, tables_dir: str, name: str, out_dir: str | None):
    """Sink and checkpoint folders for one stream over one input folder.

    Keyed by the input folder, so a rerun over the same input resumes from its
    checkpoint (and adds nothing), while another input gets its own state.
    """
    import hashlib

    from quarry.session import output_root
    key = hashlib.md5(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    root = out_dir or f"{output_root(spark)}/streams/{name}/{key}"
    return root, f"{root}/_checkpoint"


def stream_dedupe_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    root, ck = _locations(spark, tables_dir, "user_logs_dedupe", out_dir)
    dedupe_logs(stream_table(spark, tables_dir, "user_logs"), f"{root}/sink", ck)
    return read_deduped(spark, f"{root}/sink")


def stream_daily_events_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    root, ck = _locations(spark, tables_dir, "user_logs_daily_counts", out_dir)
    daily_event_counts(spark, stream_table(spark, tables_dir, "user_logs"), root, ck)
    return read_daily_counts(spark, root).drop("final")


def stream_quarterly_sink_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    root, ck = _locations(spark, tables_dir, "user_logs_quarterly", out_dir)
    quarterly_sink(spark, stream_table(spark, tables_dir, "user_logs"), root, ck)
    return quarterly_counts(spark, root)


def stream_latest_status_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    root, ck = _locations(spark, tables_dir, "order_status_current", out_dir)
    current_status(spark, stream_table(spark, tables_dir, "order_statuses"), root, ck)
    return read_current_status(spark, root)
