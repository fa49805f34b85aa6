from __future__ import annotations

import datetime as dt
import decimal

import pytest

from quarry.plans import delivery as dv
from quarry.sources.tables import SCHEMAS
from tests.conftest import assert_same

D = decimal.Decimal

CASES = [
    (dv.avg_dish_price_job, dv.AVG_DISH_PRICE_SQL, False),
    (dv.current_status_job, dv.CURRENT_STATUS_SQL, False),
    (dv.users_by_surname_job, dv.USERS_BY_SURNAME_SQL, True),
    (dv.dishes_by_prefix_job, dv.DISHES_BY_PREFIX_SQL, False),
    (dv.unpaid_orders_job, dv.UNPAID_ORDERS_SQL, False),
    (dv.expensive_share_job, dv.EXPENSIVE_SHARE_SQL, False),
    (dv.birth_date_window_job, dv.BIRTH_DATE_WINDOW_SQL, False),
    (dv.birthdays_job, dv.BIRTHDAYS_SQL, False),
    (dv.category_prices_job, dv.CATEGORY_PRICES_SQL, True),
    (dv.city_sales_rank_job, dv.CITY_SALES_RANK_SQL, False),
    (dv.user_order_count_job, dv.USER_ORDER_COUNT_SQL, False),
    (dv.above_average_dishes_job, dv.ABOVE_AVERAGE_DISHES_SQL, True),
    (dv.order_date_job, dv.ORDER_DATE_SQL, False),
    (dv.orders_since_job, dv.ORDERS_SINCE_SQL, False),
    (dv.taste_by_age_job, dv.TASTE_BY_AGE_SQL, True),
    (dv.latest_status_all_job, dv.LATEST_STATUS_ALL_SQL, False),
    (dv.status_upsert_job, dv.STATUS_UPSERT_SQL, False),
    (dv.orders_dedupe_job, dv.ORDERS_DEDUPE_SQL, False),
    (dv.fk_orphans_job, dv.FK_ORPHANS_SQL, False),
    (dv.orders_delete_cascade_job, dv.ORDERS_DELETE_CASCADE_SQL, False),
    (dv.dishes_delete_restrict_job, dv.DISHES_DELETE_RESTRICT_SQL, False),
    (dv.order_renumber_job, dv.ORDER_RENUMBER_SQL, False),
    (dv.users_retype_job, dv.USERS_RETYPE_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, small, job, sql, ordered):
    assert_same(job(spark, small), small, sql, ordered=ordered)


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, job, sql, ordered):
    assert_same(job(spark, odd), odd, sql, ordered=ordered)


def _statuses(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["order_statuses"])


def _orders(spark, rows):
    full = [(oid, ts, user, "app", city, D("10.00"), None, D("10.00"), items)
            for oid, ts, user, city, items in rows]
    return spark.createDataFrame(full, SCHEMAS["delivery_orders"])


def test_current_status_ties(spark):
    t = dt.datetime(2024, 1, 1, 12)
    orders = _orders(spark, [(1, t, "u", 1, []), (2, t, "u", 1, [])])
    st = _statuses(spark, [(1, 1, t), (1, 5, t + dt.timedelta(hours=1)), (1, 6, t + dt.timedelta(hours=1)),
                           (2, 1, t), (2, 1, t)])
    all_rows = sorted((r.order_id, r.status_id) for r in dv.current_status(orders, st, "u", "all").collect())
    one_rows = sorted((r.order_id, r.status_id) for r in dv.current_status(orders, st, "u", "one").collect())
    assert all_rows == [(1, 5), (1, 6), (2, 1)]
    assert one_rows == [(1, 6), (2, 1)]


def test_unpaid_units(spark):
    t = dt.datetime(2024, 1, 1)
    orders = _orders(spark, [(1, t, "u", 1, []), (2, t, "u", 1, []), (3, t, "u", 2, [])])
    st = _statuses(spark, [(1, 1, t), (1, 3, t), (1, 6, t), (1, 6, t), (2, 2, t), (3, 1, t)])
    assert dv.unpaid_orders(orders, st, 1, "orders").first()["count"] == 1
    assert dv.unpaid_orders(orders, st, 1, "status_rows").first()["count"] == 3


def test_age_bands(spark):
    from quarry.functions.dates import age_band
    as_of = dt.date(2024, 6, 1)
    births = [dt.datetime(2005, 1, 1), dt.datetime(2004, 6, 1), dt.datetime(1984, 6, 2),
              dt.datetime(1984, 6, 1), None]
    df = spark.createDataFrame([(b,) for b in births], "b timestamp_ntz")
    assert [r.a for r in df.select(age_band(df.b, as_of).alias("a")).collect()] == [20, 30, 40, 100, 100]


def test_upsert_is_idempotent_and_split_invariant(spark, small):
    st = dv.Tables(spark, small).order_statuses
    cut = dt.datetime(2024, 1, 1)
    target = dv.latest_status_all(st.where(st.status_dt < cut))
    batch = st.where(st.status_dt >= cut)
    once = dv.upsert_latest_status(target, batch)
    twice = dv.upsert_latest_status(once, batch)
    mid = dt.datetime(2024, 6, 1)
    parts = dv.upsert_latest_status(dv.upsert_latest_status(target, batch.where(batch.status_dt >= mid)),
                                    batch.where(batch.status_dt < mid))
    a, b, c = (sorted(tuple(r) for r in x.collect()) for x in (once, twice, parts))
    assert a == b == c


def test_dedupe_conflict_fails(spark):
    t = dt.datetime(2024, 1, 1)
    orders = _orders(spark, [(1, t, "u", 1, []), (1, t, "v", 1, [])])
    with pytest.raises(Exception, match="1"):
        dv.orders_dedupe(orders)


def test_retype_quarantines_bad_values(spark):
    # Made-up user rows for the test.
    rows = [(" 2207303f-2a0e-4b45-9882-8d211feaf139 ", " Ann ", " X ", " 5 ", " female ", "1990-02-28", "2020-01-01 10:00:00"),
            ("2207303f-2a0e-4b45-9882-8d211feaf13A", "B", "Y", "1", "male", None, None),
            ("3207303f-2a0e-4b45-9882-8d211feaf139", "C", "Z", "1", "unknown", None, None),
            ("4207303f-2a0e-4b45-9882-8d211feaf139", "D", "W", "1", None, "not set", None),
            ("5207303f-2a0e-4b45-9882-8d211feaf139", "E", "V", "1", None, "2001-02-29", None)]
    kept, bad = dv.retype_users(spark.createDataFrame(rows, SCHEMAS["app_users"]))
    k = kept.collect()
    assert [(r.user_id, r.first_name, r.city_id, r.gender) for r in k] == \
        [("2207303f-2a0e-4b45-9882-8d211feaf139", "Ann", 5, "female")]
    assert k[0].birth_date == dt.datetime(1990, 2, 28)
    assert sorted(r.failed_column for r in bad.collect()) == ["birth_date", "birth_date", "gender", "user_id"]


def test_restrict_delete_blocks_or_deletes(spark):
    from quarry.sources.tables import SCHEMAS as S
    t = dt.datetime(2024, 1, 1)
    dishes = spark.createDataFrame([
        (1, "a", "r", 0, 0, 0, [(D("1.00"), t, None)]),
        (2, "b", "r", 0, 0, 0, [(D("1.00"), t, t)]),
        (3, "c", "r", 0, 0, 0, [])], S["dishes"])
    orders = _orders(spark, [(1, t, "u", 1, [(2, 1)]), (1, t, "u", 1, [(2, 1)]), (2, t, "u", 1, [(1, 1)])])
    blockers, _ = dv.delete_dishes_restrict(dishes, orders)
    assert [(r.object_id, r.orders) for r in blockers.collect()] == [(2, 1)]
    free = _orders(spark, [(2, t, "u", 1, [(1, 1)])])
    blockers, remaining = dv.delete_dishes_restrict(dishes, free)
    assert blockers.count() == 0
    assert sorted(r.object_id for r in remaining.collect()) == [1]
