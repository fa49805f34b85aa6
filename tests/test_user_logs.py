from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from quarry.plans import delivery as dv
from quarry.plans import user_logs as ul
from quarry.sources.tables import SCHEMAS
from quarry.streaming import jobs as sj
from tests.conftest import assert_same, duck_rows

CASES = [
    (ul.partition_quarterly_job, ul.PARTITION_QUARTERLY_SQL),
    (ul.visitor_layout_job, ul.VISITOR_LAYOUT_SQL),
    (ul.visitor_timeline_job, ul.VISITOR_TIMELINE_SQL),
    (ul.logs_for_day_job, ul.LOGS_FOR_DAY_SQL),
    (ul.visitor_lookup_job, ul.VISITOR_LOOKUP_SQL),
    (ul.sessions_job, ul.SESSIONS_SQL),
    (ul.checkout_funnel_job, ul.CHECKOUT_FUNNEL_SQL),
    (sj.stream_dedupe_job, ul.VISITOR_LAYOUT_SQL.replace(
        "log_id, visitor_uuid, datetime, event", "log_id, visitor_uuid, user_id, event, datetime, log_date")),
    (sj.stream_quarterly_sink_job, ul.PARTITION_QUARTERLY_SQL),
    (sj.stream_latest_status_job, dv.LATEST_STATUS_ALL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("where", ["small", "odd"])
def test_matches_sql(spark, request, scratch, job, sql, where):
    tables = request.getfixturevalue(where)
    out = f"{scratch}/{job.__name__}-{where}"
    assert_same(job(spark, tables, out_dir=out) if "out_dir" in job.__code__.co_varnames else job(spark, tables),
                tables, sql)


def test_timeline_is_sorted(spark, small):
    rows = ul.visitor_timeline_job(spark, small).collect()
    assert rows == sorted(rows, key=lambda r: (r.datetime, r.log_id))


def test_daily_visitors_within_bound(spark, small):
    got = {r.log_date: r.visitors_est for r in ul.daily_visitors_approx_job(spark, small).collect()}
    want = dict(duck_rows(small, ul.DAILY_VISITORS_EXACT_SQL))
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) <= 0.05 * want[k] for k in want)


def test_day_filter_reaches_scan(spark, small):
    plan = ul.logs_for_day_job(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "datetime" in plan


def test_quarter_reads_prune(spark, small, scratch):
    out = f"{scratch}/quarters-prune"
    ul.partition_quarterly_job(spark, small, out)
    plan = ul.read_quarter(spark, out, "2024q2")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "2024q2" in plan


def _split_logs(spark, small, folder, name, parts, key):
    src = dv.Tables(spark, small).__getattr__(name)
    (src.repartitionByRange(parts, key).write.mode("overwrite").parquet(folder))
    return sorted(os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".parquet"))


def test_streams_survive_restart_and_match_batch(spark, small, scratch):
    """Feed the stream file by file, stop half way, restart, then replay everything."""
    import shutil
    staged = f"{scratch}/logs-staged"
    files = _split_logs(spark, small, staged, "user_logs", 6, "log_id")
    feed = f"{scratch}/logs-feed"
    os.makedirs(feed, exist_ok=True)
    out, ck = f"{scratch}/daily", f"{scratch}/daily-ck"
    qout, qck = f"{scratch}/quarterly", f"{scratch}/quarterly-ck"
    dout, dck = f"{scratch}/dedupe/sink", f"{scratch}/dedupe-ck"
    for batch in (files[:3], files[3:], []):
        for f in batch:
            shutil.copy(f, feed)
        sj.daily_event_counts(spark, sj.stream_folder(spark, feed, "user_logs", 1), out, ck)
        sj.quarterly_sink(spark, sj.stream_folder(spark, feed, "user_logs", 1), qout, qck)
        sj.dedupe_logs(sj.stream_folder(spark, feed, "user_logs", 1), dout, dck)
    assert_same(sj.read_daily_counts(spark, out).drop("final"), small, """
        SELECT log_date, event, count(DISTINCT log_id) AS events, count(DISTINCT visitor_uuid) AS visitors
        FROM user_logs GROUP BY 1, 2""")
    assert_same(sj.quarterly_counts(spark, qout), small, ul.PARTITION_QUARTERLY_SQL)
    assert_same(sj.read_deduped(spark, dout), small, "SELECT DISTINCT * FROM user_logs")


LOG = "log_id long, visitor_uuid string, user_id string, event string, datetime timestamp_ntz, log_date date"


def test_lookups_read_only_the_visitors_files(spark, tmp_path):
    begin = dt.datetime(2024, 5, 1)
    rows = [(i, "v5" if i % 3 else f"v{i % 10}", None, "view", begin + dt.timedelta(minutes=-i), begin.date())
            for i in range(600)]
    rows += rows[:50] + [(900, "V5", None, "view", begin, begin.date())]
    logs = spark.createDataFrame(rows, LOG)
    ul.store_visitor_files(logs, str(tmp_path))
    for visitor in ("v5", "V5", "v9", "v55", "a", "z", ""):
        found = ul.look_up_visitor(spark, str(tmp_path), visitor)
        want = sorted({(r[4], r[0]) for r in rows if r[1] == visitor})
        assert [(r.datetime, r.log_id) for r in found.events.collect()] == want
        assert found.files == 8 and found.files_read < 8
        assert found.files_read > 0 or not want


def test_sessions_end_after_a_longer_pause(spark):
    midnight = dt.datetime(2024, 5, 2)
    at = lambda seconds: midnight + dt.timedelta(seconds=seconds)
    moments = [(-1700, None, "view"), (-20, None, "view"), (1780, "u", "view"), (3580, None, "payment"),
               (5380.000001, None, "payments"), (5400, None, "view")]
    rows = [(i, "v", user, event, at(s), at(s).date()) for i, (s, user, event) in enumerate(moments)]
    rows += [rows[2], (50, "w", None, "payment", at(0), at(0).date())]
    got = sorted(tuple(r) for r in ul.sessions(spark.createDataFrame(rows[::-1], LOG)).collect())
    assert got == [("v", at(-1700), at(3580), 4, True, True), ("v", at(5380.000001), at(5400), 2, False, False),
                   ("w", at(0), at(0), 1, False, True)]


def test_funnel_steps_follow_each_other(spark):
    begin = dt.datetime(2024, 1, 31, 23, 50)
    visits = {"a": "dish_view checkout add_to_cart payment", "b": "dish_view add_to_cart login checkout payment",
              "c": "payment checkout add_to_cart dish_view", "d": "add_to_cart dish_view dish_view add_to_cart", "e": "checkout"}
    rows = [(i, visitor, None, event, begin + dt.timedelta(minutes=7 * i), begin.date())
            for visitor, events in visits.items() for i, event in enumerate(events.split())]
    # At one moment the number of the log row decides: paid only after the checkout.
    rows += [(n, "f", None, event, begin, begin.date()) for n, event in ((4, "payment"), (1, "dish_view"), (3, "checkout"), (2, "add_to_cart"))]
    got = sorted(tuple(r) for r in ul.checkout_funnel(spark.createDataFrame(rows + rows[:3], LOG)).collect())
    assert got == [(dt.date(2024, 1, 1), 4, 4, 2, 2), (dt.date(2024, 2, 1), 1, 0, 0, 0)]


def feed(spark, folder, name, rows):
    """One more file of rows for a stream over ``folder``."""
    spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("append").parquet(str(folder))


def test_days_are_final_after_72_hours(spark, tmp_path):
    source, out, start = tmp_path / "logs", str(tmp_path / "out"), dt.datetime(2024, 5, 1)

    def counts(*hours):
        feed(spark, source, "user_logs", [
            (int(h * 1000), "v", None, "view", start + dt.timedelta(hours=h), (start + dt.timedelta(hours=h)).date()) for h in hours])
        sj.daily_event_counts(spark, sj.stream_folder(spark, str(source), "user_logs"), out, f"{tmp_path}/ck")
        return {r.log_date.day: (r.events, r.final) for r in sj.read_daily_counts(spark, out).collect() if r.log_date.month == 5}

    assert counts(1, 2) == {1: (2, False)}
    assert counts(*(95 + i / 40 for i in range(30)), 24 * 300) == {1: (2, False), 4: (30, False)}   # one row far ahead doesn't end the day
    assert counts(23.5)[1] == (3, False)   # about 72 hours late
    assert counts(96.1)[1] == (3, True)
    assert counts(5)[1] == (4, True)       # later still: corrects the day


def test_status_table_is_updated_by_key(spark, tmp_path):
    source, out, start = tmp_path / "statuses", str(tmp_path / "out"), dt.datetime(2024, 5, 1)
    rng, sent = random.Random(9), []
    for size in (40, 3, 1, 60, 0):   # each round restarts the stream
        rows = [(rng.randrange(25), rng.randrange(1, 7), start + dt.timedelta(hours=rng.randrange(50))) for _ in range(size)]
        sent += rows
        feed(spark, source, "order_statuses", rows)
        sj.current_status(spark, sj.stream_folder(spark, str(source), "order_statuses"), out, f"{tmp_path}/ck", buckets=4)
        want = {order: max((at, status) for o, status, at in sent if o == order) for order, *_ in sent}
        got = sj.read_current_status(spark, out).collect()
        assert len(got) == len(want) and {r.order_id: (r.status_dt, r.status_id) for r in got} == want
    # A replay of all batches, as after a lost checkpoint, ends with the same table.
    sj.current_status(spark, sj.stream_folder(spark, str(source), "order_statuses"), out, f"{tmp_path}/ck2", buckets=4)
    assert {r.order_id: (r.status_dt, r.status_id) for r in sj.read_current_status(spark, out).collect()} == want
