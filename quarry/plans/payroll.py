"""Payroll: employee rates, project closing, work logging and salaries.

Requests that arrive as batches (rate changes, work entries, projects to
close, employee rows) are DataFrames, applied set-wise: rate changes are
folded per employee in array order with ``aggregate``; entries are validated
with an ordered rule chain; project bonuses come from one aggregate per
project joined to its contributors.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.maintenance import capture_changes, upsert
from quarry.operators.quality import ConstraintViolation
from quarry.session import job_folder
from quarry.sources.store import append_batch, commit, latest_version, read_appended, read_batches, read_committed
from quarry.sources.tables import SCHEMAS, Tables

RATE_FLOOR = 500
HISTORY_SEED_DATE = dt.date(2020, 12, 26)
BONUS_CAP_HOURS = 16
OVERTIME_AFTER_HOURS = 160

CHANGE_ELEMENT = T.ArrayType(T.StructType([T.StructField("employee_id", T.StringType()),
                                           T.StructField("rate_change", T.StringType())]))


# --------------------------------------------------------------------------- rate changes


def parse_changes(batches: DataFrame, col: str = "changes") -> DataFrame:
    """Rows of (pos, employee_id, rate_change) from JSON arrays, positions from 1.

    ``rate_change`` is read as text and cast, so ``5`` and ``"5"`` both work; a
    missing or non-integer value fails the job, and so does broken JSON.
    """
    elems = batches.select(F.posexplode(F.from_json(F.col(col), CHANGE_ELEMENT, {"mode": "FAILFAST"})).alias("i", "e"))
    parsed = elems.select((F.col("i") + 1).alias("pos"), F.col("e.employee_id").alias("employee_id"),
                          F.col("e.rate_change").try_cast("int").alias("rate_change"))
    bad = parsed.where(F.col("rate_change").isNull()).select("pos").limit(5).collect()
    if bad:
        raise ConstraintViolation(f"rate changes without an integer rate_change at {[r.pos for r in bad]}")
    return parsed


def _step(rate: Column, change: Column) -> Column:
    exact = rate.cast("decimal(20,0)") * (F.lit(100) + change) / F.lit(100)
    return F.round(F.greatest(exact, F.lit(RATE_FLOOR).cast("decimal(20,0)")), 0).cast("int")


def rate_steps(employees: DataFrame, changes: DataFrame) -> DataFrame:
    """Per employee with changes: the rate before and after each change, in order.

    Only ids present in ``employees`` are kept. The fold runs over one
    employee's changes of one batch.
    """
    per = (changes.groupBy("employee_id")
                  .agg(F.array_sort(F.collect_list(F.struct("pos", "rate_change"))).alias("chg")))
    known = employees.select(F.col("id").alias("employee_id"), "rate").join(per, "employee_id")

    def step(acc, x):
        before = F.coalesce(F.try_element_at(acc, F.lit(-1))["rate"], F.col("rate"))
        return F.concat(acc, F.array(F.struct(x["pos"].cast("bigint").alias("pos"),
                                              before.alias("before"),
                                              _step(before, x["rate_change"]).alias("rate"))))

    steps = F.aggregate("chg", F.array().cast("array<struct<pos:bigint,before:int,rate:int>>"), step)
    return known.select("employee_id", F.col("rate").alias("start_rate"), steps.alias("steps"))


def apply_rate_changes(employees: DataFrame, changes: DataFrame) -> DataFrame:
    steps = rate_steps(employees, changes).select(
        F.col("employee_id").alias("id"), F.element_at("steps", -1)["rate"].alias("new_rate"))
    return (employees.join(steps, "id", "left")
                     .select("id", "name", F.coalesce("new_rate", "rate").alias("rate")))


def rate_history(employees: DataFrame, changes: DataFrame, as_of: dt.date,
                 earlier: DataFrame | None = None) -> DataFrame:
    """Seed rows (seq 0 at the seed date) plus one row per step that changes a rate.

    Employees with ``earlier`` history get no seed row, and their ``seq`` goes on from there.
    """
    last = (employees.select(F.col("id").alias("employee_id"), F.lit(None).cast("int").alias("last")) if earlier is None
            else earlier.groupBy("employee_id").agg(F.max("seq").alias("last")))
    new = employees.join(last.where("last is not null"), F.col("id") == F.col("employee_id"), "left_anti")
    seed = new.select(F.col("id").alias("employee_id"), F.lit(0).alias("seq"), "rate",
                            F.lit(HISTORY_SEED_DATE).alias("from_date"))
    moved = rate_steps(employees, changes).select(
        "employee_id", F.filter("steps", lambda s: s["rate"] != s["before"]).alias("moved"))
    rows = moved.join(last, "employee_id", "left").select("employee_id", "last", F.posexplode("moved").alias("i", "s")).select(
        "employee_id", (F.coalesce("last", F.lit(0)) + F.col("i") + 1).alias("seq"), F.col("s.rate").alias("rate"),
        F.lit(as_of).alias("from_date"))
    return seed.unionByName(rows).select("employee_id", F.col("seq").cast("int"), "rate", "from_date")


def index_rates(employees: DataFrame, pct: int) -> DataFrame:
    """Raise rates by ``pct``, or ``pct + 2`` when strictly below the mean rate."""
    stats = employees.agg(F.sum("rate").alias("s"), F.count("rate").alias("n"))
    below = F.col("rate") * stats.select("n").scalar() < stats.select("s").scalar()
    factor = F.when(below, F.lit(100 + pct + 2)).otherwise(F.lit(100 + pct))
    new = F.round(F.col("rate").cast("decimal(20,0)") * factor / F.lit(100), 0).cast("int")
    return employees.select("id", "name", new.alias("rate"))


def rate_change_rows(old: DataFrame, new: DataFrame, as_of: dt.date) -> DataFrame:
    """History rows (employee_id, rate, from_date) for inserted or re-rated employees."""
    changed = capture_changes(old, new, ["id"], ["rate"])
    return changed.select(F.col("id").alias("employee_id"), "rate", F.lit(as_of).alias("from_date"))


def upsert_employees(employees: DataFrame, batch: DataFrame) -> DataFrame:
    return upsert(employees, batch.select("id", "name", "rate"), ["id"], ["name", "rate"])


# --------------------------------------------------------------------------- projects and logs


def close_projects(projects: DataFrame, logs: DataFrame, ids: DataFrame):
    """(new projects, bonus log rows, rejected ids) for closing the projects in ``ids``."""
    req = ids.select(F.col("id")).distinct()
    checked = req.join(projects.select("id", "is_active", "estimated_time"), "id", "left")
    reason = (F.when(F.col("is_active").isNull(), F.lit("unknown project"))
               .when(~F.col("is_active"), F.lit("not active")))
    checked = checked.withColumn("reason", reason)
    rejected = checked.where(F.col("reason").isNotNull()).select("id", "reason")
    closing = checked.where(F.col("reason").isNull()).select("id", "estimated_time")
    new_projects = (projects.join(closing.select("id").withColumn("_close", F.lit(True)), "id", "left")
                            .select("id", "estimated_time",
                                    F.when(F.col("_close"), F.lit(False)).otherwise(F.col("is_active"))
                                     .alias("is_active")))
    per = (logs.join(closing.select(F.col("id").alias("project_id")), "project_id", "left_semi")
               .groupBy("project_id")
               .agg(F.sum("work_hours").alias("s"), F.count_distinct("employee_id").alias("n"),
                    F.max("work_date").alias("d")))
    est = closing.select(F.col("id").alias("project_id"), "estimated_time")
    left = F.col("estimated_time") - F.col("s")
    b = F.least(F.floor(left * 3 / (F.col("n") * 4)), F.lit(BONUS_CAP_HOURS)).cast("int")
    bonus = (per.join(est, "project_id")
                .where(F.col("estimated_time").isNotNull() & (F.col("estimated_time") > F.col("s")))
                .withColumn("b", b).where(F.col("b") > 0))
    contributors = logs.select("employee_id", "project_id").distinct()
    rows = (contributors.join(bonus.select("project_id", "b", "d"), "project_id")
                        .select("employee_id", "project_id", F.col("d").alias("work_date"),
                                F.col("b").alias("work_hours"), F.lit(False).alias("required_review"),
                                F.lit(False).alias("is_paid")))
    return new_projects, rows, rejected


def log_work(employees: DataFrame, projects: DataFrame, entries: DataFrame, as_of: dt.date) -> DataFrame:
    """Validate work entries: the first failing rule names the status; accepted ones are flagged."""
    e = (entries.join(projects.select(F.col("id").alias("project_id"), "is_active"), "project_id", "left")
                .join(employees.select(F.col("id").alias("employee_id")).withColumn("_emp", F.lit(True)),
                      "employee_id", "left"))
    h = F.col("work_hours")
    status = (F.when(F.col("is_active").isNull(), F.lit("unknown project"))
               .when(~F.col("is_active"), F.lit("project closed"))
               .when(F.col("_emp").isNull(), F.lit("unknown employee"))
               .when(h.isNull() | (h < 1) | (h > 24), F.lit("hours out of range"))
               .otherwise(F.lit("accepted")))
    ok = status == "accepted"
    review = ((h > 16) | (F.col("work_date") > F.lit(as_of))
              | (F.col("work_date") < F.lit(as_of - dt.timedelta(days=7))))
    return e.select("entry_no", "employee_id", "project_id", "work_date", "work_hours",
                    F.when(ok, review).alias("required_review"), F.when(ok, F.lit(False)).alias("is_paid"),
                    status.alias("status"))


REJECT_SEVERITY = {"unknown project": "error", "project closed": "error", "unknown employee": "error",
                   "hours out of range": "warning"}


def severity(status: Column) -> Column:
    out = None
    for k, v in REJECT_SEVERITY.items():
        out = F.when(status == k, F.lit(v)) if out is None else out.when(status == k, F.lit(v))
    return out


def busiest_project(logs: DataFrame) -> DataFrame:
    per = logs.groupBy("project_id").agg(F.sum("work_hours").alias("h"))
    return per.orderBy(F.desc("h"), "project_id").limit(1).select("project_id")


def best_workers(employees: DataFrame, logs: DataFrame, project_id: str | None = None, k: int = 3) -> DataFrame:
    mine = (logs.join(busiest_project(logs), "project_id", "left_semi") if project_id is None
            else logs.where(F.col("project_id") == project_id))
    named = mine.join(employees.select(F.col("id").alias("employee_id"), F.col("name").alias("employee")),
                      "employee_id")
    per = named.groupBy("employee").agg(F.sum("work_hours").cast("long").alias("work_hours"),
                                        F.count_distinct("work_date").alias("days"))
    return per.orderBy(F.desc("work_hours"), F.desc("days"), "employee").limit(k).select("employee", "work_hours")


def _in_range(start: dt.date, end: dt.date) -> Column:
    return F.col("work_date").between(F.lit(start), F.lit(end))


def _due(start: dt.date, end: dt.date) -> Column:
    return ~F.col("is_paid") & ~F.col("required_review") & _in_range(start, end)


def month_salary(employees: DataFrame, logs: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    due = logs.where(_due(start, end))
    per = due.groupBy("employee_id").agg(F.sum("work_hours").cast("long").alias("worked_hours"))
    j = per.join(employees.select(F.col("id").alias("employee_id"), F.col("name").alias("employee"), "rate"),
                 "employee_id")
    h = F.col("worked_hours").cast("decimal(20,2)")
    rate = F.col("rate").cast("decimal(20,2)")
    base = F.lit(OVERTIME_AFTER_HOURS)
    salary = F.when(F.col("worked_hours") <= OVERTIME_AFTER_HOURS, h * rate).otherwise(
        base * rate + (h - base) * rate * F.lit(1.25).cast("decimal(3,2)"))
    return j.select(F.col("employee_id").alias("id"), "employee", "worked_hours",
                    salary.cast("decimal(20,2)").alias("salary"))


def review_list(employees: DataFrame, logs: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    flagged = logs.where(~F.col("is_paid") & F.col("required_review") & _in_range(start, end))
    return (flagged.join(employees.select(F.col("id").alias("employee_id"), F.col("name").alias("employee")),
                         "employee_id")
                   .select("employee").distinct())


def log_orphans(employees: DataFrame, projects: DataFrame, logs: DataFrame) -> DataFrame:
    emp = (logs.join(employees.select(F.col("id").alias("employee_id")), "employee_id", "left_anti")
               .groupBy(F.col("employee_id").alias("missing_id")).count()
               .select(F.lit("unknown employee").alias("reason"), "missing_id", F.col("count").alias("rows")))
    prj = (logs.join(projects.select(F.col("id").alias("project_id")), "project_id", "left_anti")
               .groupBy(F.col("project_id").alias("missing_id")).count()
               .select(F.lit("unknown project").alias("reason"), "missing_id", F.col("count").alias("rows")))
    return emp.unionByName(prj)


def project_budget(projects: DataFrame, logs: DataFrame, employees: DataFrame) -> DataFrame:
    """Hours, people and labour cost of every project, and the hours left of its estimate.

    Hours of people who aren't among the ``employees`` count but cost nothing.
    """
    worked = (logs.groupBy("project_id", "employee_id")
                  .agg(F.sum("work_hours").alias("hours"), F.max("work_date").alias("last"))
                  .join(employees.select(F.col("id").alias("employee_id"), "rate"), "employee_id", "left"))
    spent = worked.groupBy("project_id").agg(
        F.sum("hours").alias("hours"), F.count("employee_id").alias("contributors"), F.max("last").alias("last_work_date"),
        F.sum(F.col("hours") * F.col("rate")).alias("cost"))
    none = F.lit(0).cast("long")
    return (projects.select(F.col("id").alias("project_id"), "is_active", "estimated_time").join(spent, "project_id", "left")
            .select("project_id", "is_active", F.coalesce("hours", none).alias("hours"),
                    F.coalesce("contributors", none).alias("contributors"), "last_work_date",
                    F.coalesce("cost", none).alias("cost"),
                    (F.col("estimated_time") - F.coalesce("hours", none)).alias("hours_left")))


def mark_paid(employees: DataFrame, logs: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """The logs with all hours as paid that ``month_salary`` counts for the period."""
    known = employees.select(F.col("id").alias("employee_id"), F.lit(True).alias("known"))
    return logs.join(known, "employee_id", "left").select(*(
        F.when(F.col("known") & _due(start, end), True).otherwise(F.col(c)).alias(c) if c == "is_paid" else c
        for c in SCHEMAS["work_logs"].names))


# --------------------------------------------------------------------------- jobs

DEFAULT_START, DEFAULT_END = dt.date(2024, 5, 1), dt.date(2024, 5, 31)


def apply_rate_changes_run(spark: SparkSession, employees: DataFrame, changes: DataFrame,
                           as_of: dt.date, out_root: str) -> DataFrame:
    """Write the new employees and append one history row per changing step."""
    new = apply_rate_changes(employees, changes)
    hist = rate_history(employees, changes, as_of, read_appended(spark, out_root, "rate_history_steps")).where("seq > 0")
    commit(spark, out_root, {"employees": new, "rate_history_steps": hist})
    return read_committed(spark, out_root, "employees")


def rate_history_run(spark: SparkSession, employees: DataFrame, changes: DataFrame, as_of: dt.date,
                     out_root: str, batch_id: str) -> DataFrame:
    """Append this batch's history rows under ``batch_id``; return the whole history.

    A rerun of the latest batch replaces its own rows.
    """
    earlier = read_batches(spark, f"{out_root}/rate_history")
    if earlier is not None:
        earlier = earlier.where(F.col("batch_id") != batch_id)
    append_batch(f"{out_root}/rate_history", batch_id, rate_history(employees, changes, as_of, earlier))
    return read_batches(spark, f"{out_root}/rate_history").drop("batch_id")


def employees_upsert_run(spark: SparkSession, employees: DataFrame, batch: DataFrame, as_of: dt.date,
                         out_root: str) -> DataFrame:
    """Merge ``batch`` into the employees stored under ``out_root`` and record changed rates.

    ``employees`` are the first snapshot; later runs go on from the stored one, so
    the same batch sent again changes nothing.
    """
    if latest_version(spark, out_root) is not None:
        employees = read_committed(spark, out_root, "employees")
    new = upsert_employees(employees, batch)
    commit(spark, out_root, {"employees": new, "rate_history": rate_change_rows(employees, new, as_of)})
    return read_committed(spark, out_root, "employees")


def log_work_run(spark: SparkSession, employees: DataFrame, projects: DataFrame, entries: DataFrame,
                 as_of: dt.date, out_root: str) -> DataFrame:
    checked = log_work(employees, projects, entries, as_of)
    accepted = checked.where(F.col("status") == "accepted").select(
        "employee_id", "project_id", "work_date", "work_hours", "required_review", "is_paid")
    rejected = checked.where(F.col("status") != "accepted").withColumn("severity", severity(F.col("status")))
    commit(spark, out_root, {"work_logs_appended": accepted, "rejected_entries": rejected})
    return checked


def index_rates_job(spark: SparkSession, tables_dir: str, pct: int = 10,
                    as_of: dt.date = dt.date(2024, 7, 1), out_root: str | None = None) -> DataFrame:
    root = out_root or job_folder(spark, "payroll/index_rates", tables_dir)
    employees = Tables(spark, tables_dir).employees
    new = index_rates(employees, pct)
    commit(spark, root, {"employees": new, "rate_history": rate_change_rows(employees, new, as_of)})
    return read_committed(spark, root, "employees")


def close_projects_job(spark: SparkSession, tables_dir: str, ids: DataFrame | None = None,
                       out_root: str | None = None) -> DataFrame:
    """Close the given projects (every listed project by default) and grant bonuses."""
    root = out_root or job_folder(spark, "payroll/close_projects", tables_dir)
    t = Tables(spark, tables_dir)
    projects, logs = t.projects, t.work_logs
    new_projects, bonus, rejected = close_projects(projects, logs, ids if ids is not None
                                                   else projects.select("id"))
    commit(spark, root, {"projects": new_projects, "work_logs_bonus": bonus, "rejected": rejected})
    return read_committed(spark, root, "work_logs_bonus")


def best_workers_job(spark: SparkSession, tables_dir: str, project_id: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return best_workers(t.employees, t.work_logs, project_id)


def month_salary_job(spark: SparkSession, tables_dir: str, start: dt.date = DEFAULT_START,
                     end: dt.date = DEFAULT_END, out_root: str | None = None) -> DataFrame:
    """Salaries owed, stored with the list of names whose flagged hours await review."""
    t = Tables(spark, tables_dir)
    root = out_root or job_folder(spark, "payroll/salary", tables_dir)
    commit(spark, root, {"salaries": month_salary(t.employees, t.work_logs, start, end),
                         "to_review": review_list(t.employees, t.work_logs, start, end)})
    return read_committed(spark, root, "salaries")


def review_list_job(spark: SparkSession, tables_dir: str, start: dt.date = DEFAULT_START,
                    end: dt.date = DEFAULT_END) -> DataFrame:
    t = Tables(spark, tables_dir)
    return review_list(t.employees, t.work_logs, start, end)


def log_orphans_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return log_orphans(t.employees, t.projects, t.work_logs)


def pay_month_run(spark: SparkSession, employees: DataFrame, logs: DataFrame, start: dt.date, end: dt.date,
                  out_root: str) -> DataFrame:
    """Write the payslips of a period and the work logs with its hours marked as paid.

    Both are committed together. ``logs`` are the first snapshot; later runs go on
    from the stored one, so hours that were paid once are never paid again. All
    payslips: ``read_appended(spark, out_root, "payslips")``.
    """
    if latest_version(spark, out_root) is not None:
        logs = read_committed(spark, out_root, "work_logs")
    slips = month_salary(employees, logs, start, end).withColumns({"period_start": F.lit(start), "period_end": F.lit(end)})
    commit(spark, out_root, {"payslips": slips, "work_logs": mark_paid(employees, logs, start, end)})
    return read_committed(spark, out_root, "work_logs")


def project_budget_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return project_budget(t.projects, t.work_logs, t.employees)


def pay_month_job(spark: SparkSession, tables_dir: str, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END,
                  out_root: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return pay_month_run(spark, t.employees, t.work_logs, start, end,
                         out_root or job_folder(spark, "payroll/pay_month", tables_dir))


# --------------------------------------------------------------------------- DuckDB SQL of each result

INDEX_RATES_SQL = """
SELECT id, name, CAST(round(CAST(rate AS DECIMAL(20,0)) *
       CASE WHEN rate * (SELECT count(rate) FROM employees) < (SELECT sum(rate) FROM employees)
            THEN 112 ELSE 110 END / 100.0, 0) AS INTEGER) AS rate
FROM employees"""

CLOSE_PROJECTS_SQL = """
WITH closing AS (SELECT id, estimated_time FROM projects WHERE is_active),
per AS (SELECT project_id, sum(work_hours) AS s, count(DISTINCT employee_id) AS n, max(work_date) AS d
        FROM work_logs WHERE project_id IN (SELECT id FROM closing) GROUP BY 1),
bonus AS (SELECT p.project_id, p.d, CAST(least((3 * (c.estimated_time - p.s)) // (4 * p.n), 16) AS INTEGER) AS b
          FROM per p JOIN closing c ON c.id = p.project_id
          WHERE c.estimated_time IS NOT NULL AND c.estimated_time > p.s)
SELECT DISTINCT w.employee_id, w.project_id, b.d AS work_date, b.b AS work_hours,
       false AS required_review, false AS is_paid
FROM work_logs w JOIN bonus b USING (project_id) WHERE b.b > 0"""

BEST_WORKERS_SQL = """
WITH p AS (SELECT project_id FROM work_logs GROUP BY 1 ORDER BY sum(work_hours) DESC, project_id LIMIT 1)
SELECT e.name AS employee, CAST(sum(w.work_hours) AS BIGINT) AS work_hours
FROM work_logs w JOIN employees e ON e.id = w.employee_id
WHERE w.project_id = (SELECT project_id FROM p)
GROUP BY e.name ORDER BY work_hours DESC, count(DISTINCT w.work_date) DESC, e.name LIMIT 3"""

MONTH_SALARY_SQL = """
WITH per AS (SELECT employee_id, CAST(sum(work_hours) AS BIGINT) AS h FROM work_logs
             WHERE NOT is_paid AND NOT required_review AND work_date BETWEEN DATE '2024-05-01' AND DATE '2024-05-31'
             GROUP BY 1)
SELECT e.id, e.name AS employee, per.h AS worked_hours,
       CAST(CASE WHEN per.h <= 160 THEN per.h * e.rate
                 ELSE 160 * e.rate + (per.h - 160) * e.rate * 1.25 END AS DECIMAL(20,2)) AS salary
FROM per JOIN employees e ON e.id = per.employee_id"""

REVIEW_LIST_SQL = """
SELECT DISTINCT e.name AS employee FROM work_logs w JOIN employees e ON e.id = w.employee_id
WHERE NOT w.is_paid AND w.required_review AND w.work_date BETWEEN DATE '2024-05-01' AND DATE '2024-05-31'"""

LOG_ORPHANS_SQL = """
SELECT 'unknown employee' AS reason, employee_id AS missing_id, count(*) AS rows FROM work_logs
WHERE employee_id NOT IN (SELECT id FROM employees) GROUP BY 2
UNION ALL
SELECT 'unknown project', project_id, count(*) FROM work_logs
WHERE project_id NOT IN (SELECT id FROM projects) GROUP BY 2"""

PROJECT_BUDGET_SQL = """
SELECT p.id AS project_id, any_value(p.is_active) AS is_active, CAST(coalesce(sum(w.work_hours), 0) AS BIGINT) AS hours,
       count(DISTINCT w.employee_id) AS contributors, max(w.work_date) AS last_work_date,
       CAST(coalesce(sum(w.work_hours * e.rate), 0) AS BIGINT) AS cost,
       CAST(any_value(p.estimated_time) - coalesce(sum(w.work_hours), 0) AS BIGINT) AS hours_left
FROM projects p LEFT JOIN work_logs w ON w.project_id = p.id LEFT JOIN employees e ON e.id = w.employee_id
GROUP BY p.id"""

PAY_MONTH_SQL = """
SELECT employee_id, project_id, work_date, work_hours, required_review,
       is_paid OR (NOT required_review AND work_date BETWEEN DATE '2024-05-01' AND DATE '2024-05-31'
                   AND employee_id IN (SELECT id FROM employees)) AS is_paid
FROM work_logs"""
