from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from quarry.plans import delivery_tables as tables
from quarry.sources.tables import SCHEMAS
from tests.conftest import assert_same


@pytest.mark.parametrize("where", ["small", "odd"])
def test_order_lines_match_sql_and_reruns_replace_them(spark, request, tmp_path, where):
    folder = request.getfixturevalue(where)
    for _ in range(2):
        assert_same(tables.normalize_job(spark, folder, str(tmp_path)), folder, tables.ORDER_ITEMS_SQL)


@pytest.mark.parametrize("where", ["small", "odd"])
def test_reconciliation_matches_sql(spark, request, where):
    folder = request.getfixturevalue(where)
    assert_same(tables.payment_reconciliation_job(spark, folder), folder, tables.PAYMENT_RECONCILIATION_SQL)


def test_every_verdict(spark):
    at, hundred = dt.datetime(2024, 1, 1), Decimal("100.00")
    orders = spark.createDataFrame([(i, at, "u", None, 1, None, None, hundred, []) for i in (1, 1, 2, 3, 4, 5, 6)],
                                   SCHEMAS["delivery_orders"])
    sums = [(1, 1, "60"), (2, 1, "40"), (2, 1, "40"), (3, 4, "100"), (4, 5, "99.99"), (5, 6, "100.01"), (6, 9, "5")]
    payments = spark.createDataFrame([(i, o, Decimal(s)) for i, o, s in sums], SCHEMAS["payments"])
    statuses = spark.createDataFrame([(o, 2, at) for o in (1, 1, 3, 5, 6, 9)] + [(2, 1, at), (4, 3, at)], SCHEMAS["order_statuses"])
    rows = tables.payment_reconciliation(payments, orders, statuses).collect()
    assert {r.order_id: r.verdict for r in rows} == {
        1: "settled", 2: "unpaid", 3: "payment missing", 4: "status missing", 5: "underpaid", 6: "overpaid", 9: "unknown order"}
    assert len(rows) == 7
