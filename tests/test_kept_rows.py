"""Rows and digits that conversions must not lose."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quarry.functions.dates import parse_timestamp
from quarry.functions.numeric import ratio_percent, round_to
from quarry.plans import delivery, payroll, user_logs


def test_percent_is_rounded_once(spark):
    ratio = ratio_percent(F.lit(25003), F.lit(30003))
    assert spark.range(1).select(round_to(ratio, 2, 5)).first()[0] == Decimal("83.33")


def test_large_city_ids_are_kept(spark):
    row = ("0a1b2c3d-0000-4000-8000-000000000001", "A", "B", "1000000000", "male", "2000-02-29", "2020-03-08 02:30:00")
    users = spark.createDataFrame([row], "user_id string, first_name string, last_name string, city_id string, "
                                         "gender string, birth_date string, registration_date string")
    kept, quarantine = delivery.retype_users(users)
    assert kept.first().city_id == 1_000_000_000 and quarantine.isEmpty()


def test_hours_that_a_zone_skips_are_kept(spark):
    texts = spark.createDataFrame([("2020-03-08 02:30:00",), ("2020-03-08",), ("2020-03",)], "t string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = [r[0] for r in texts.select(parse_timestamp(F.col("t"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == [dt.datetime(2020, 3, 8, 2, 30), dt.datetime(2020, 3, 8), None]


def test_broken_rate_changes_fail(spark):
    batch = spark.createDataFrame([('[{"employee_id": "e1", "rate_change": 5',)], "changes string")
    with pytest.raises(Exception, match="(?i)malformed"):
        payroll.parse_changes(batch).collect()


def test_rewritten_quarters_hold_only_the_new_logs(spark, scratch):
    def logs(*months):
        return spark.createDataFrame(
            [(m, "v", None, "open", dt.datetime(2024, m, 5), dt.date(2024, m, 5)) for m in months],
            "log_id long, visitor_uuid string, user_id string, event string, datetime timestamp_ntz, log_date date")

    out = f"{scratch}/rewritten-quarters"
    user_logs.write_quarterly(logs(1, 5, 9), out)
    user_logs.write_quarterly(logs(2), out)
    assert [r.rows for r in user_logs.partition_counts(spark, out).orderBy(F.desc("rows")).collect()] == [1, 0]
