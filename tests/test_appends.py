"""Tables that grow from run to run keep what earlier runs added."""

from __future__ import annotations

import datetime as dt

from quarry.plans import delivery, payroll
from quarry.sources.store import commit, read_appended, read_committed
from quarry.sources.tables import SCHEMAS

DAY = dt.date(2024, 3, 1)


def changes(spark, *rows):
    return spark.createDataFrame([(i, *row) for i, row in enumerate(rows, 1)], "pos long, employee_id string, rate_change int")


def history(rows):
    return sorted((r.employee_id, r.seq, r.rate) for r in rows.collect())


def test_appended_rows_of_all_versions(spark, tmp_path):
    root = str(tmp_path)
    assert read_appended(spark, root, "log") is None
    commit(spark, root, {"log": spark.range(2), "state": spark.range(5)})
    commit(spark, root, {"state": spark.range(1)})
    commit(spark, root, {"log": spark.range(2, 3)})
    assert sorted(r.id for r in read_appended(spark, root, "log").collect()) == [0, 1, 2]
    assert read_committed(spark, root, "state", 2).count() == 1


def test_payment_ids_go_on_after_an_empty_batch(spark, tmp_path):
    requests = lambda *rows: spark.createDataFrame(list(rows), "pos long, order_id long, payment_sum double")
    run = lambda batch: sorted((r.payment_id, r.order_id) for r in delivery.add_payments_run(
        spark, batch, dt.datetime(2024, 3, 1, 12), str(tmp_path)).collect())
    assert run(requests((1, 70, 5.0), (2, 40, 1.5))) == [(1, 70), (2, 40)]
    assert run(requests()) == []
    assert run(requests((1, 40, 2.0))) == [(3, 40)]
    assert read_appended(spark, str(tmp_path), "payments").count() == 3
    assert read_appended(spark, str(tmp_path), "order_statuses_appended").where("status_id = 2").count() == 3


def test_rate_history_goes_on(spark, tmp_path):
    first = spark.createDataFrame([("a", "Ann", 600), ("b", "Bob", 700)], SCHEMAS["employees"])
    later = spark.createDataFrame([("a", "Ann", 660), ("b", "Bob", 700), ("c", "Cid", 800)], SCHEMAS["employees"])
    run = lambda employees, batch, name: history(payroll.rate_history_run(
        spark, employees, batch, DAY, str(tmp_path), name))
    one = [("a", 0, 600), ("a", 1, 660), ("b", 0, 700)]
    assert run(first, changes(spark, ("a", 10)), "one") == one
    assert run(first, changes(spark, ("a", 10)), "one") == one
    assert run(first, changes(spark), "none") == one
    assert run(later, changes(spark, ("a", 50), ("b", 10)), "two") == sorted(
        [*one, ("a", 2, 990), ("b", 1, 770), ("c", 0, 800)])


def test_rate_changes_keep_the_steps_of_earlier_runs(spark, tmp_path):
    employees = spark.createDataFrame([("a", "Ann", 600)], SCHEMAS["employees"])
    for change in (10, 50):
        employees = payroll.apply_rate_changes_run(spark, employees, changes(spark, ("a", change)), DAY, str(tmp_path))
    assert history(read_appended(spark, str(tmp_path), "rate_history_steps")) == [("a", 1, 660), ("a", 2, 990)]


def test_appended_orders_keep_their_rows_and_ids(spark, tmp_path):
    existing = spark.createDataFrame([(120,)], "order_id long")
    noon = dt.datetime(2024, 3, 1, 12)

    def run(*costs, as_of=noon):
        rows = [(i, "u", "web", 1, cost, None, cost, [(5, 1)]) for i, cost in enumerate(costs, 1)]
        batch = spark.createDataFrame(rows, "pos long, user_id string, device_type string, city_id int, total_cost double, "
                                            "discount double, final_cost double, items array<struct<item:long,count:long>>")
        appended = delivery.append_orders_run(spark, existing, batch, as_of, f"{tmp_path}/orders")
        return sorted((r.order_id, float(r.final_cost)) for r in appended.collect())

    first, second = [(121, 5.0), (122, 7.0)], [(123, 9.0)]
    assert run(5.0, 7.0) == first
    assert run(9.0) == second  # another batch of the same time
    assert run(5.0, 7.0) == first  # the older one again
    assert run(5.0, 7.0, as_of=noon + dt.timedelta(1)) == [(124, 5.0), (125, 7.0)]
    assert spark.read.parquet(f"{tmp_path}/orders").count() == 5


def test_an_employee_batch_sent_again_changes_nothing(spark, tmp_path):
    employees = spark.createDataFrame([("a", "Ann", 600), ("b", "Bob", 700)], SCHEMAS["employees"])
    batch = spark.createDataFrame([("a", "Ann", 650), ("b", "Rob", 700), ("c", "Cid", None)], SCHEMAS["employees"])

    def run(rows):
        found = payroll.employees_upsert_run(spark, employees, rows, DAY, str(tmp_path)).collect()
        return sorted(map(tuple, found)), read_appended(spark, str(tmp_path), "rate_history").count()

    merged = [("a", "Ann", 650), ("b", "Rob", 700), ("c", "Cid", None)]
    assert run(batch) == run(batch) == (merged, 2)
    assert run(batch.where("id = 'c'").withColumn("rate", batch.rate.isNull().cast("int"))) == (
        [*merged[:2], ("c", "Cid", 1)], 3)
