"""App event log: partitioned and clustered copies, lookups and daily visitors.

Rows equal in ``log_id`` are re-sent copies, so one ``dropDuplicates`` on the
id removes them. Two stored layouts serve the lookups:

* quarterly partitions (``partition=2024q1`` ...) so a day's lookup prunes to
  one folder, with rows outside every quarter in a quarantine folder;
* a narrow copy range-partitioned and sorted by (visitor, time), so a
  visitor's rows sit in few files. The smallest and largest visitor of each file
  are stored beside it, so that a lookup opens only files that can hold its visitor.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import job_folder, output_root
from quarry.sources.store import commit, latest_version, read_committed
from quarry.sources.tables import Tables

# Quarterly partitions of the log: label, first day, first day after.
QUARTERS = [
    ("2024q1", dt.date(2024, 1, 1), dt.date(2024, 4, 1)),
    ("2024q2", dt.date(2024, 4, 1), dt.date(2024, 7, 1)),
    ("2024q3", dt.date(2024, 7, 1), dt.date(2024, 10, 1)),
    ("2024q4", dt.date(2024, 10, 1), dt.date(2025, 1, 1)),
]
REJECTED = "rejected"
# The steps from looking at a dish to paying.
FUNNEL = ("dish_view", "add_to_cart", "checkout", "payment")
LOG_COLUMNS = ["log_id", "visitor_uuid", "user_id", "event", "datetime", "log_date"]


def distinct_logs(logs: DataFrame) -> DataFrame:
    return logs.dropDuplicates(["log_id"])


def quarter_label(log_date: Column, quarters=QUARTERS) -> Column:
    """Label of the half-open range holding the date, null when none does."""
    out = None
    for label, lo, hi in quarters:
        cond = (log_date >= F.lit(lo)) & (log_date < F.lit(hi))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def write_quarterly(logs: DataFrame, out_dir: str, quarters=QUARTERS) -> None:
    """Commit distinct rows as table ``quarters``, partitioned by quarter, and rejects as ``quarantine``.

    Each call is a new version of both tables, so quarters that the logs no
    longer have are gone from it.
    """
    labelled = distinct_logs(logs).withColumn("partition", quarter_label(F.col("log_date"), quarters))
    # No shuffle by label: a quarter holds a quarter of the rows, so every
    # task writes its own file per quarter instead of one task per quarter.
    commit(logs.sparkSession, out_dir, {
        "quarters": labelled.where(F.col("partition").isNotNull()),
        "quarantine": labelled.where(F.col("partition").isNull()).drop("partition")},
        partition_by={"quarters": ["partition"]})


def read_quarter(spark: SparkSession, out_dir: str, label: str) -> DataFrame:
    """One quarter's rows; the partition filter prunes every other folder."""
    return read_committed(spark, out_dir, "quarters").where(F.col("partition") == label)


def partition_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    kept = read_committed(spark, out_dir, "quarters").groupBy("partition").agg(F.count(F.lit(1)).alias("rows"))
    rejected = read_committed(spark, out_dir, "quarantine").agg(F.count(F.lit(1)).alias("rows")) \
        .select(F.lit(REJECTED).alias("partition"), "rows")
    return kept.unionByName(rejected)


def write_visitor_layout(logs: DataFrame, out_dir: str, partitions: int | None = None) -> None:
    """Narrow copy ordered by (visitor_uuid, datetime) across and within files."""
    n = partitions or int(logs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (distinct_logs(logs).select("log_id", "visitor_uuid", "datetime", "event")
        .repartitionByRange(n, "visitor_uuid", "datetime")
        .sortWithinPartitions("visitor_uuid", "datetime")
        .write.mode("overwrite").parquet(out_dir))


def busiest_visitor(logs: DataFrame) -> DataFrame:
    per = logs.groupBy("visitor_uuid").agg(F.count_distinct("log_id").alias("n"))
    return per.orderBy(F.desc("n"), "visitor_uuid").limit(1).select("visitor_uuid")


def visitor_timeline(logs: DataFrame, visitor: str | None = None) -> DataFrame:
    """One visitor's distinct log rows in time order (the busiest visitor by default)."""
    mine = (logs.join(busiest_visitor(logs), "visitor_uuid", "left_semi") if visitor is None
            else logs.where(F.col("visitor_uuid") == visitor))
    return distinct_logs(mine).select("log_id", "event", "datetime").orderBy("datetime", "log_id")


def logs_for_day(logs: DataFrame, as_of: dt.date, mode: str = "day") -> DataFrame:
    """Rows of the day ``as_of`` (mode 'day') or of the days after it (mode 'after').

    Written as timestamp ranges, so the filter reaches the Parquet scan.
    """
    start = dt.datetime.combine(as_of, dt.time())
    nxt = start + dt.timedelta(days=1)
    if mode == "day":
        cond = (F.col("datetime") >= F.lit(start)) & (F.col("datetime") < F.lit(nxt))
    elif mode == "after":
        cond = F.col("datetime") >= F.lit(nxt)
    else:
        raise ValueError("mode must be 'day' or 'after'")
    return distinct_logs(logs.where(cond)).select(*LOG_COLUMNS)


def daily_visitors_approx(logs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct visitors per log date (HyperLogLog++, relative error ``rsd``)."""
    return logs.groupBy("log_date").agg(
        F.approx_count_distinct("visitor_uuid", rsd).cast("double").alias("visitors_est"))


# --------------------------------------------------------------------------- lookups in the visitor layout


def store_visitor_files(logs: DataFrame, root: str) -> None:
    """Write the visitor-ordered copy under ``root``, then the list of its files with their range of visitors.

    The list is committed last, so a copy that was cut short is never read.
    """
    write_visitor_layout(logs, f"{root}/events")
    spark = logs.sparkSession
    files = (spark.read.parquet(f"{root}/events").groupBy(F.col("_metadata.file_path").alias("file"))
             .agg(F.min("visitor_uuid").alias("least"), F.max("visitor_uuid").alias("greatest")))
    commit(spark, root, {"files": files})


@dataclass
class VisitorLookup:
    events: DataFrame   # the visitor's events in time order
    files: int          # files of the stored copy
    files_read: int     # files that can hold the visitor, the only ones opened


def look_up_visitor(spark: SparkSession, root: str, visitor: str) -> VisitorLookup:
    """One visitor's events from the copy stored under ``root``."""
    files = read_committed(spark, root, "files")
    holding = [r.file for r in files.where(F.lit(visitor).between(F.col("least"), F.col("greatest"))).collect()]
    copy = spark.read.parquet(*holding) if holding else spark.read.parquet(f"{root}/events").limit(0)
    events = copy.where(F.col("visitor_uuid") == visitor).select("log_id", "event", "datetime").orderBy("datetime", "log_id")
    return VisitorLookup(events, files.count(), len(holding))


def sessions(logs: DataFrame, gap: dt.timedelta = dt.timedelta(minutes=30)) -> DataFrame:
    """Visits: a visitor's events, each at most ``gap`` after the one before.

    Events of one visitor in the same time slot of length ``gap`` always belong
    together, so they are summed first. What is left to be put in order is at most
    one row for each visitor and slot, however busy the visitor is.
    """
    micros = gap // dt.timedelta(microseconds=1)
    moment = F.expr("timestampdiff(microsecond, timestamp_ntz'1970-01-01', datetime)")
    slots = (distinct_logs(logs).groupBy("visitor_uuid", F.floor(moment / F.lit(max(micros, 1))).alias("slot"))
             .agg(F.min("datetime").alias("begin"), F.max("datetime").alias("end"), F.count("*").alias("events"),
                  F.max(F.col("user_id").isNotNull()).alias("logged_in"), F.max(F.col("event") == "payment").alias("paid")))
    order = Window.partitionBy("visitor_uuid").orderBy("begin")
    pause = F.timestamp_diff("MICROSECOND", F.lag("end").over(order), F.col("begin"))
    visit = F.sum(F.when(F.col("pause") > micros, 1).otherwise(0)).over(order)
    return (slots.withColumn("pause", pause).withColumn("visit", visit).groupBy("visitor_uuid", "visit")
            .agg(F.min("begin").alias("session_start"), F.max("end").alias("session_end"), F.sum("events").alias("events"),
                 F.max("logged_in").alias("logged_in"), F.max("paid").alias("paid")).drop("visit"))


def checkout_funnel(logs: DataFrame, steps: tuple[str, ...] = FUNNEL) -> DataFrame:
    """Visitors by the month of their first view, and how many reach each further step.

    A stretch of events turns the number of steps reached before it into the
    number reached after it. Stretches of an hour are summed up so, then put in a
    row for each visitor; a busy visitor's events are never sorted as a whole.
    Repeated rows change nothing.
    """
    starts = F.array(*(F.lit(i) for i in range(len(steps))))
    step = F.array_position(F.array(*map(F.lit, steps)), F.col("event")).cast("int")

    def advance(reached: Column, event: Column) -> Column:
        return F.transform(reached, lambda r: F.when(event["step"] == r + 1, r + 1).otherwise(r))

    hours = (logs.where(F.col("event").isin(*steps))
             .groupBy("visitor_uuid", F.date_trunc("hour", "datetime").alias("hour"))
             .agg(F.array_sort(F.collect_set(F.struct("datetime", "log_id", step.alias("step")))).alias("events"),
                  F.min(F.when(step == 1, F.col("datetime"))).alias("viewed"))
             .select("visitor_uuid", "hour", "viewed", F.aggregate("events", starts, advance).alias("reached")))
    after = lambda r, hour: F.when(r < len(steps), F.get(hour["reached"], r)).otherwise(r)
    visitors = (hours.groupBy("visitor_uuid")
                .agg(F.array_sort(F.collect_list(F.struct("hour", "reached"))).alias("hours"), F.min("viewed").alias("viewed"))
                .where("viewed is not null")
                .select(F.trunc(F.to_date("viewed"), "month").alias("month"), F.aggregate("hours", F.lit(0), after).alias("steps")))
    names = ["viewed", "added", "checked_out", "paid"]
    return visitors.groupBy("month").agg(*(F.count_if(F.col("steps") >= i + 1).alias(n) for i, n in enumerate(names)))


# --------------------------------------------------------------------------- jobs


def visitor_lookup_job(spark: SparkSession, tables_dir: str, visitor: str | None = None,
                       out_root: str | None = None) -> DataFrame:
    """One visitor's events (by default that of the first log row) from the visitor-ordered copy.

    The copy is stored on the first lookup and kept while the log's files stay the
    same. How many files it has and how many were read is logged.
    """
    logs = Tables(spark, tables_dir).user_logs
    parts = logs.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    state = hashlib.md5(repr(sorted(map(tuple, parts.collect()))).encode()).hexdigest()[:12]
    root = f"{out_root or job_folder(spark, 'user_logs/visitor_files', tables_dir)}/{state}"
    if latest_version(spark, root) is None:
        store_visitor_files(logs, root)
    if visitor is None:
        visitor = logs.agg(F.min_by("visitor_uuid", "log_id")).first()[0]
    found = look_up_visitor(spark, root, visitor)
    logging.getLogger(__name__).info("visitor %s: read %d of %d files", visitor, found.files_read, found.files)
    return found.events


def sessions_job(spark: SparkSession, tables_dir: str, gap: int = 30) -> DataFrame:
    """Visits of all visitors; ``gap`` in minutes."""
    return sessions(Tables(spark, tables_dir).user_logs, dt.timedelta(minutes=gap))


def partition_quarterly_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or f"{output_root(spark)}/user_logs/quarterly"
    write_quarterly(Tables(spark, tables_dir).user_logs, out)
    return partition_counts(spark, out)


def visitor_layout_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or f"{output_root(spark)}/user_logs/by_visitor"
    write_visitor_layout(Tables(spark, tables_dir).user_logs, out)
    return spark.read.parquet(out)


def visitor_timeline_job(spark: SparkSession, tables_dir: str, visitor: str | None = None) -> DataFrame:
    return visitor_timeline(Tables(spark, tables_dir).user_logs, visitor)


def logs_for_day_job(spark: SparkSession, tables_dir: str, as_of: dt.date = dt.date(2024, 6, 1),
                     mode: str = "day") -> DataFrame:
    return logs_for_day(Tables(spark, tables_dir).user_logs, as_of, mode)


def daily_visitors_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_visitors_approx(Tables(spark, tables_dir).user_logs)


def checkout_funnel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checkout_funnel(Tables(spark, tables_dir).user_logs)


# --------------------------------------------------------------------------- DuckDB SQL of each result

PARTITION_QUARTERLY_SQL = """
WITH d AS (SELECT DISTINCT ON (log_id) * FROM user_logs),
l AS (SELECT CASE WHEN log_date >= DATE '2024-01-01' AND log_date < DATE '2024-04-01' THEN '2024q1'
                  WHEN log_date >= DATE '2024-04-01' AND log_date < DATE '2024-07-01' THEN '2024q2'
                  WHEN log_date >= DATE '2024-07-01' AND log_date < DATE '2024-10-01' THEN '2024q3'
                  WHEN log_date >= DATE '2024-10-01' AND log_date < DATE '2025-01-01' THEN '2024q4'
                  ELSE 'rejected' END AS partition FROM d)
SELECT partition, count(*) AS rows FROM l GROUP BY 1"""

VISITOR_LAYOUT_SQL = "SELECT DISTINCT log_id, visitor_uuid, datetime, event FROM user_logs"

VISITOR_TIMELINE_SQL = """
WITH v AS (SELECT visitor_uuid FROM user_logs GROUP BY 1 ORDER BY count(DISTINCT log_id) DESC, visitor_uuid LIMIT 1)
SELECT DISTINCT log_id, event, datetime FROM user_logs WHERE visitor_uuid = (SELECT visitor_uuid FROM v)
ORDER BY datetime, log_id"""

LOGS_FOR_DAY_SQL = """
SELECT DISTINCT log_id, visitor_uuid, user_id, event, datetime, log_date FROM user_logs
WHERE CAST(datetime AS DATE) = DATE '2024-06-01'"""

DAILY_VISITORS_EXACT_SQL = """
SELECT log_date, CAST(count(DISTINCT visitor_uuid) AS DOUBLE) AS visitors_est FROM user_logs GROUP BY 1"""

DISTINCT_LOGS_SQL = "SELECT DISTINCT ON (log_id) * FROM user_logs"

DAILY_EVENTS_SQL = """
SELECT log_date, event, count(DISTINCT log_id) AS events, count(DISTINCT visitor_uuid) AS visitors
FROM user_logs GROUP BY 1, 2"""

VISITOR_LOOKUP_SQL = """
SELECT DISTINCT log_id, event, datetime FROM user_logs
WHERE visitor_uuid = (SELECT arg_min(visitor_uuid, log_id) FROM user_logs) ORDER BY datetime, log_id"""

SESSIONS_SQL = """
WITH d AS (SELECT DISTINCT ON (log_id) * FROM user_logs),
b AS (SELECT *, CASE WHEN datetime - lag(datetime) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS opens
      FROM d WINDOW w AS (PARTITION BY visitor_uuid ORDER BY datetime, log_id)),
v AS (SELECT *, sum(opens) OVER (PARTITION BY visitor_uuid ORDER BY datetime, log_id) AS visit FROM b)
SELECT visitor_uuid, min(datetime) AS session_start, max(datetime) AS session_end, count(*) AS events,
       bool_or(user_id IS NOT NULL) AS logged_in, bool_or(event = 'payment') AS paid
FROM v GROUP BY visitor_uuid, visit"""

CHECKOUT_FUNNEL_SQL = """
WITH l AS (SELECT DISTINCT visitor_uuid AS v, event, (datetime, log_id) AS moment FROM user_logs),
a AS (SELECT v, min(moment) AS moment FROM l WHERE event = 'dish_view' GROUP BY 1),
b AS (SELECT v, min(l.moment) AS moment FROM l JOIN a USING (v) WHERE event = 'add_to_cart' AND l.moment > a.moment GROUP BY 1),
c AS (SELECT v, min(l.moment) AS moment FROM l JOIN b USING (v) WHERE event = 'checkout' AND l.moment > b.moment GROUP BY 1),
d AS (SELECT v, min(l.moment) AS moment FROM l JOIN c USING (v) WHERE event = 'payment' AND l.moment > c.moment GROUP BY 1)
SELECT CAST(date_trunc('month', a.moment[1]) AS DATE) AS month, count(*) AS viewed, count(b.v) AS added, count(c.v) AS checked_out,
       count(d.v) AS paid
FROM a LEFT JOIN b USING (v) LEFT JOIN c ON c.v = a.v LEFT JOIN d ON d.v = a.v GROUP BY 1"""
