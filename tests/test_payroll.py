from __future__ import annotations

import datetime as dt
import decimal

import pytest

from quarry.plans import payroll as pr
from quarry.sources.store import read_appended
from quarry.sources.tables import SCHEMAS
from tests.conftest import assert_same

D = decimal.Decimal

CASES = [
    (pr.index_rates_job, pr.INDEX_RATES_SQL),
    (pr.close_projects_job, pr.CLOSE_PROJECTS_SQL),
    (pr.best_workers_job, pr.BEST_WORKERS_SQL),
    (pr.month_salary_job, pr.MONTH_SALARY_SQL),
    (pr.review_list_job, pr.REVIEW_LIST_SQL),
    (pr.log_orphans_job, pr.LOG_ORPHANS_SQL),
    (pr.project_budget_job, pr.PROJECT_BUDGET_SQL),
    (pr.pay_month_job, pr.PAY_MONTH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("where", ["small", "odd"])
def test_matches_sql(spark, request, job, sql, where):
    tables = request.getfixturevalue(where)
    assert_same(job(spark, tables), tables, sql)


def _employees(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["employees"])


def test_rate_changes_compound_and_floor(spark):
    emp = _employees(spark, [("a", "Ann", 600), ("b", "Bob", 550), ("c", "Cid", 700)])
    changes = pr.parse_changes(spark.createDataFrame(
        [('[{"employee_id": "a", "rate_change": -50}, {"employee_id": "b", "rate_change": "5"},'
          ' {"employee_id": "a", "rate_change": 10}, {"employee_id": "zz", "rate_change": 3},'
          ' {"employee_id": "c", "rate_change": 0}]',)], "changes string"))
    got = {r.id: r.rate for r in pr.apply_rate_changes(emp, changes).collect()}
    assert got == {"a": 550, "b": 578, "c": 700}
    hist = sorted(tuple(r) for r in pr.rate_history(emp, changes, dt.date(2024, 1, 1)).collect())
    assert hist == [("a", 0, 600, dt.date(2020, 12, 26)), ("a", 1, 500, dt.date(2024, 1, 1)),
                    ("a", 2, 550, dt.date(2024, 1, 1)), ("b", 0, 550, dt.date(2020, 12, 26)),
                    ("b", 1, 578, dt.date(2024, 1, 1)), ("c", 0, 700, dt.date(2020, 12, 26))]


def test_rate_change_without_integer_fails(spark):
    with pytest.raises(Exception, match="integer"):
        pr.parse_changes(spark.createDataFrame([('[{"employee_id": "a"}]',)], "changes string"))


def test_index_rates_example(spark):
    emp = _employees(spark, [("a", "A", 500), ("b", "B", 1000), ("c", "C", 1500)])
    assert sorted(r.rate for r in pr.index_rates(emp, 10).collect()) == [560, 1100, 1650]


def test_close_projects_bonus(spark):
    projects = spark.createDataFrame([("p1", 100, True), ("p2", 200, True), ("p3", 10, False),
                                      ("p4", None, True), ("p5", 50, True)], SCHEMAS["projects"])
    d = dt.date(2024, 1, 10)
    logs = spark.createDataFrame(
        [(e, p, d, 30, False, False) for p in ("p1", "p2") for e in ("x", "y")] +
        [("x", "p4", d, 1, False, False), ("x", "p5", d, 50, False, False)], SCHEMAS["work_logs"])
    ids = spark.createDataFrame([("p1",), ("p2",), ("p3",), ("p4",), ("p5",), ("nope",)], "id string")
    projects2, bonus, rejected = pr.close_projects(projects, logs, ids)
    assert sorted((r.project_id, r.employee_id, r.work_hours) for r in bonus.collect()) == \
        [("p1", "x", 15), ("p1", "y", 15), ("p2", "x", 16), ("p2", "y", 16)]
    assert sorted(tuple(r) for r in rejected.collect()) == [("nope", "unknown project"), ("p3", "not active")]
    assert all(not r.is_active for r in projects2.collect())


def test_log_work_rules(spark):
    emp = _employees(spark, [("e", "E", 1000)])
    projects = spark.createDataFrame([("p", None, True), ("q", None, False)], SCHEMAS["projects"])
    today = dt.date(2024, 3, 10)
    entries = spark.createDataFrame([
        (1, "e", "p", today, 0), (2, "e", "p", today, 16), (3, "e", "p", today, 17), (4, "e", "p", today, 25),
        (5, "e", "p", today - dt.timedelta(days=7), 8), (6, "e", "p", today - dt.timedelta(days=8), 8),
        (7, "e", "q", today, 8), (8, "nobody", "p", today, 8), (9, "e", "zz", today, 8)],
        "entry_no long, employee_id string, project_id string, work_date date, work_hours int")
    got = {r.entry_no: (r.status, r.required_review) for r in pr.log_work(emp, projects, entries, today).collect()}
    assert got == {1: ("hours out of range", None), 2: ("accepted", False), 3: ("accepted", True),
                   4: ("hours out of range", None), 5: ("accepted", False), 6: ("accepted", True),
                   7: ("project closed", None), 8: ("unknown employee", None), 9: ("unknown project", None)}


def test_salary_overtime(spark):
    emp = _employees(spark, [("e", "E", 1000)])
    d = dt.date(2024, 5, 2)
    logs = spark.createDataFrame([("e", "p", d, 10, False, False)] * 17, SCHEMAS["work_logs"])
    row = pr.month_salary(emp, logs, dt.date(2024, 5, 1), dt.date(2024, 5, 31)).first()
    assert (row.worked_hours, row.salary) == (170, D("172500.00"))


def test_upsert_replaces_and_inserts_and_is_idempotent(spark):
    emp = _employees(spark, [("a", "Ann", 600), ("b", "Bob", 700)])
    batch = _employees(spark, [("a", None, 650), ("c", "Cid", 800)])
    new = pr.upsert_employees(emp, batch)
    assert sorted(tuple(r) for r in new.collect()) == [("a", None, 650), ("b", "Bob", 700), ("c", "Cid", 800)]
    hist = sorted((r.employee_id, r.rate) for r in pr.rate_change_rows(emp, new, dt.date(2024, 1, 1)).collect())
    assert hist == [("a", 650), ("c", 800)]
    again = pr.upsert_employees(new, batch)
    assert pr.rate_change_rows(new, again, dt.date(2024, 1, 2)).count() == 0
    with pytest.raises(Exception, match="twice"):
        pr.upsert_employees(emp, batch.unionByName(batch))


def test_no_hour_is_paid_twice(spark, tmp_path):
    employees = _employees(spark, [("a", "Ann", 100), ("b", "Bob", 200)])
    day = lambda n: dt.date(2024, 5, n)
    logs = spark.createDataFrame([
        ("a", "p", day(1), 8, False, False), ("a", "p", day(1), 8, False, False), ("a", "p", day(20), 5, False, False),
        ("b", "p", day(2), 7, True, False), ("b", "p", day(3), 6, False, True), ("x", "p", day(4), 3, False, False)],
        SCHEMAS["work_logs"])
    slips = lambda: sorted((r.id, r.worked_hours) for r in read_appended(spark, str(tmp_path), "payslips").collect())
    paid = pr.pay_month_run(spark, employees, logs, day(1), day(10), str(tmp_path))
    assert sorted((r.employee_id, r.work_hours) for r in paid.where("is_paid").collect()) == [("a", 8), ("a", 8), ("b", 6)]
    assert slips() == [("a", 16)]
    for _ in range(2):   # a longer period that overlaps, then the same again
        paid = pr.pay_month_run(spark, employees, logs, day(1), day(31), str(tmp_path))
        assert paid.where("is_paid").count() == 4 and paid.count() == 6
        assert slips() == [("a", 5), ("a", 16)]
