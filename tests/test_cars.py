from __future__ import annotations

import decimal

import pytest
from pyspark.sql import types as T

from quarry.plans import cars
from quarry.sources.tables import SCHEMAS
from tests.conftest import assert_same

D = decimal.Decimal


def _raw(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["car_sales_raw"])


def test_split_descriptor_cases(spark):
    rows = [(1, "Acme Road Star, dark red", None, None, None, None, None, None, None),
            (2, "Acme, red", None, None, None, None, None, None, None),
            (3, "Acme Road", None, None, None, None, None, None, None),
            (4, None, None, None, None, None, None, None, None),
            (5, "Ärger  Zwei,blau", None, None, None, None, None, None, None)]
    got = {r.id: tuple(r)[1:] for r in cars.split_auto(_raw(spark, rows)).collect()}
    assert got[1] == ("Acme", "Road Star", "dark red", True)
    assert got[2] == (None, None, None, False)
    assert got[3] == (None, None, None, False)
    assert got[4] == (None, None, None, False)
    assert got[5] == ("Ärger", " Zwei", "blau", True)


def test_identical_sales_collapse_and_discount_defaults(spark):
    import datetime as dt
    day = dt.date(2020, 1, 1)
    rows = [(1, "Acme Road, red", D("5.0"), D("90"), day, "Ann", "+1 5", None, "USA"),
            (2, "Acme Road, red", D("5.0"), D("90"), day, "Ann", "+1 5", None, "USA"),
            (3, "Acme Road, red", None, D("80"), day, "Ann", "+1 5", 10, "USA"),
            (4, "Bolt X, blue", None, D("10"), day, "Bob", "7", 100, None),
            (5, "Bolt X, blue", None, D("-1"), day, "Bob", "7", 0, None)]
    orders = cars.clean_orders(_raw(spark, rows))
    got = sorted(tuple(r) for r in orders.collect())
    assert len(got) == 3
    ann = [r for r in got if r[0] == "Ann"]
    assert all(r[6] == D("0") for r in ann)
    assert all(r[4] == D("5.0") for r in ann)
    rng = cars.list_price_range(orders).collect()
    assert [(r.country, r.price_max, r.price_min) for r in rng] == [("USA", D("90.00"), D("80.00"))]


def test_full_discount_in_scope_fails(spark):
    import datetime as dt
    rows = [(1, "Acme Road, red", None, D("90"), dt.date(2020, 1, 1), "Ann", "1", 100, "USA")]
    with pytest.raises(Exception):
        cars.list_price_range(cars.clean_orders(_raw(spark, rows))).collect()


@pytest.mark.parametrize("job,sql,ordered", [
    (cars.avg_price_brand_year_job, cars.AVG_PRICE_BRAND_YEAR_SQL, True),
    (cars.avg_price_month_job, cars.AVG_PRICE_MONTH_SQL, True),
    (cars.cars_by_customer_job, cars.CARS_BY_CUSTOMER_SQL, True),
    (cars.list_price_range_job, cars.LIST_PRICE_RANGE_SQL, False),
    (cars.customers_by_prefix_job, cars.CUSTOMERS_BY_PREFIX_SQL, False),
    (cars.missing_consumption_job, cars.MISSING_CONSUMPTION_PCT_SQL, False),
    (cars.auto_split_job, cars.AUTO_SPLIT_SQL, False),
    (cars.sales_quality_job, cars.SALES_QUALITY_SQL, False),
])
def test_reports_match_sql(spark, small, job, sql, ordered):
    assert_same(job(spark, small), small, sql, ordered=ordered)


def test_quality_on_odd_rows(spark, odd):
    assert_same(cars.sales_quality_job(spark, odd), odd, cars.SALES_QUALITY_SQL)
    assert_same(cars.auto_split_job(spark, odd), odd, cars.AUTO_SPLIT_SQL)


def test_normalize_writes_keyed_tables_and_joins_back(spark, small, scratch):
    root = f"{scratch}/cars-normalize"
    first = cars.normalize_job(spark, small, root)
    again = cars.normalize_job(spark, small, root)
    a = sorted(tuple(r) for r in first.collect())
    b = sorted(tuple(r) for r in again.collect())
    assert a == b
    direct = sorted(tuple(r) for r in cars.clean_orders(cars._raw(spark, small)).collect())
    assert a == direct
    ids = spark.read.parquet(f"{root}/v=2/customers").orderBy("id").collect()
    assert [r.id for r in ids] == list(range(1, len(ids) + 1))
