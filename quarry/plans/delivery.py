"""Food delivery: orders, statuses, dishes, users and their reports and upkeep.

Raw inputs have re-sent copies: orders equal in ``order_id`` are copies and
status rows may repeat exactly. ``distinct_orders`` and ``distinct_statuses``
remove them with one partially aggregated shuffle. Price histories and item
lists are nested arrays and are exploded only inside the jobs that need them.

Lookup reports take their parameter (a user, a visitor, an order); when none is
given they look up the busiest one, chosen inside the same plan.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.dates import age_band, parse_timestamp
from quarry.functions.numeric import exact_mean, ratio_percent, round_to
from quarry.operators.keys import assign_keys
from quarry.operators.quality import ConstraintViolation
from quarry.operators.relational import latest_by
from quarry.plans.sqltext import exact_mean_sql
from quarry.session import checkpoint_dir, output_root
from quarry.sources.store import append_batch, commit, read_appended, read_batches, read_committed
from quarry.sources.tables import Tables

# Status ids of an order and their names.
STATUS_NAMES = {1: "created", 2: "paid", 3: "cooking", 4: "delivering", 5: "delivered",
                6: "cancelled"}
PAID = 2

UUID_PATTERN = "^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$"
GENDERS = ["male", "female"]


# --------------------------------------------------------------------------- shared pieces


def distinct_orders(orders: DataFrame) -> DataFrame:
    """One row per order id (re-sent copies are identical)."""
    return orders.dropDuplicates(["order_id"])


def distinct_statuses(statuses: DataFrame) -> DataFrame:
    return statuses.distinct()


def current_prices(dishes: DataFrame, *cols: str) -> DataFrame:
    """Open-ended price periods (null ``date_end``), one row per period."""
    return (dishes.select(*cols, F.explode("prices").alias("p"))
                  .where(F.col("p.date_end").isNull())
                  .select(*cols, F.col("p.price").alias("price")))


def item_lines(orders: DataFrame, *cols: str) -> DataFrame:
    """One row per element of ``items``: ``item`` and ``count`` plus ``cols``."""
    return (orders.select(*cols, F.explode("items").alias("it"))
                  .select(*cols, F.col("it.item").alias("item"), F.col("it.count").alias("count")))


def status_name(col: Column) -> Column:
    out = None
    for k, v in STATUS_NAMES.items():
        out = F.when(col == k, F.lit(v)) if out is None else out.when(col == k, F.lit(v))
    return out


def busiest_user(orders: DataFrame) -> DataFrame:
    """One-row frame with the user of the most distinct orders (ties: smallest id)."""
    per_user = orders.groupBy("user_id").agg(F.count_distinct("order_id").alias("n"))
    return per_user.orderBy(F.desc("n"), "user_id").limit(1).select("user_id")


def busiest_visitor(logs: DataFrame) -> DataFrame:
    per = logs.groupBy("visitor_uuid").agg(F.count_distinct("log_id").alias("n"))
    return per.orderBy(F.desc("n"), "visitor_uuid").limit(1).select("visitor_uuid")


def _pick(df: DataFrame, col: str, value, default: DataFrame) -> DataFrame:
    if value is None:
        return df.join(default, col, "left_semi")
    return df.where(F.col(col) == F.lit(value))


# --------------------------------------------------------------------------- users


def retype_users(app_users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Trim and retype the loaded users; return (kept, quarantined).

    A row is quarantined whole, with the first column that fails: a user id
    that is not a lower-case UUID, a city id that is not an integer, a gender
    outside male/female, or a date that matches neither accepted format.
    """
    t = app_users.select(*[F.trim(F.col(c)).alias(c) for c in app_users.columns])
    typed = t.select(
        "user_id",
        F.col("first_name").substr(1, 100).alias("first_name"),
        F.col("last_name").substr(1, 100).alias("last_name"),
        F.col("city_id").try_cast("int").alias("city_id"),
        F.col("gender"),
        parse_timestamp(F.col("birth_date")).alias("birth_date"),
        parse_timestamp(F.col("registration_date")).alias("registration_date"),
        F.col("city_id").alias("_city"), F.col("birth_date").alias("_birth"),
        F.col("registration_date").alias("_reg"))
    failed = (F.when(~F.coalesce(F.col("user_id").rlike(UUID_PATTERN), F.lit(False)), F.lit("user_id"))
               .when(F.col("_city").isNotNull() & F.col("city_id").isNull(), F.lit("city_id"))
               .when(F.col("gender").isNotNull() & ~F.col("gender").isin(*GENDERS), F.lit("gender"))
               .when(F.col("_birth").isNotNull() & F.col("birth_date").isNull(), F.lit("birth_date"))
               .when(F.col("_reg").isNotNull() & F.col("registration_date").isNull(),
                     F.lit("registration_date")))
    checked = typed.withColumn("failed_column", failed)
    cols = ["user_id", "first_name", "last_name", "city_id", "gender", "birth_date",
            "registration_date"]
    kept = checked.where(F.col("failed_column").isNull()).select(*cols)
    quarantine = (checked.where(F.col("failed_column").isNotNull())
                         .join(t.select("user_id", *[F.col(c).alias(f"raw_{c}") for c in t.columns
                                                     if c != "user_id"]), "user_id", "left")
                         .select("user_id", "failed_column", *[f"raw_{c}" for c in t.columns
                                                               if c != "user_id"]))
    return kept, quarantine


def users_retype_job(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Write the retyped users and the quarantined rows; return the retyped users."""
    root = out_root or f"{output_root(spark)}/delivery/users"
    kept, quarantine = retype_users(Tables(spark, tables_dir).app_users)
    commit(spark, root, {"users": kept, "users_quarantine": quarantine})
    return read_committed(spark, root, "users")


def users_by_surname(app_users: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """Users whose trimmed surname is one of ``names``, id descending.

    Without ``names``, the three most frequent surnames are used.
    """
    t = app_users.select(*[F.trim(F.col(c)).alias(c) for c in ("user_id", "first_name", "last_name")])
    if names is None:
        top = (t.where(F.col("last_name").isNotNull()).groupBy("last_name").count()
                .orderBy(F.desc("count"), "last_name").limit(3).select("last_name"))
        hits = t.join(top, "last_name", "left_semi")
    else:
        hits = t.where(F.col("last_name").isin([n.strip(" ") for n in names]))
    return hits.select("user_id", "first_name").orderBy(F.desc("user_id"))


def birth_date_window(users: DataFrame, as_of: dt.date, city: int = 1, days: int = 3) -> DataFrame:
    """Users of ``city`` born (full date, year included) within ``days`` of ``as_of``."""
    born = F.to_date("birth_date")
    lo = as_of - dt.timedelta(days=days)
    hi = as_of + dt.timedelta(days=days)
    return (users.where((F.col("city_id") == city) & born.between(F.lit(lo), F.lit(hi)))
                 .select("user_id", F.datediff(F.lit(as_of), born).cast("int").alias("days_diff")))


def birthdays(users: DataFrame, city: int = 4, month_day: str = "1231") -> DataFrame:
    return (users.where((F.col("city_id") == city)
                        & (F.date_format("birth_date", "MMdd") == F.lit(month_day)))
                 .select("user_id", "first_name", "last_name", "city_id", "gender"))


# --------------------------------------------------------------------------- dishes and prices


def avg_dish_price(dishes: DataFrame, rest: str, as_of: dt.date) -> DataFrame:
    """Mean of the price periods valid on ``as_of`` of partners whose id contains ``rest``."""
    periods = (dishes.where(F.col("rest_id").contains(rest))
                     .select(F.explode("prices").alias("p")))
    valid = periods.where((F.to_date("p.date_begin") <= F.lit(as_of))
                          & (F.col("p.date_end").isNull() | (F.to_date("p.date_end") >= F.lit(as_of))))
    return valid.agg(round_to(exact_mean("p.price"), 6, 20).alias("avg_price"))


def dishes_by_prefix(dishes: DataFrame, prefix: str = "salat") -> DataFrame:
    return dishes.where(F.col("name").startswith(prefix)).select("object_id", "name")


def expensive_share(dishes: DataFrame, limit: float = 1000.00) -> DataFrame:
    """Fraction of current prices above ``limit``; fails when there is none."""
    prices = current_prices(dishes)
    return prices.agg((F.count_if(F.col("price") > F.lit(limit)).cast("double")
                       / F.count(F.lit(1)).cast("double")).alias("share"))


CATEGORY_LABELS = [("fish", "average price with fish"), ("meat", "average price with meat"),
                   ("spicy", "average price of spicy food")]


def category_prices(dishes: DataFrame) -> DataFrame:
    """Mean current price of fish, meat and spicy dishes, one labelled row each."""
    prices = current_prices(dishes, "fish", "meat", "spicy")
    sums = prices.agg(*[agg for flag, _ in CATEGORY_LABELS for agg in (
        F.sum(F.when(F.col(flag) == 1, F.col("price"))).alias(f"{flag}_sum"),
        F.count(F.when(F.col(flag) == 1, F.col("price"))).alias(f"{flag}_n"))])
    rows = F.explode(F.array(*[F.struct(F.lit(label).alias("label"), F.col(f"{flag}_sum").alias("s"),
                                        F.col(f"{flag}_n").alias("n"))
                               for flag, label in CATEGORY_LABELS])).alias("r")
    mean = F.col("r.s") / F.when(F.col("r.n") > 0, F.col("r.n")).cast("decimal(20,0)")
    return (sums.select(rows)
                .select(F.col("r.label").alias("label"), round_to(mean, 6, 20).alias("avg_price"))
                .orderBy(F.asc_nulls_last("avg_price"), "label"))


# --------------------------------------------------------------------------- orders


def city_sales_rank(orders: DataFrame, lo: dt.datetime, hi: dt.datetime) -> DataFrame:
    """Cities numbered by total final cost of orders in ``[lo, hi)``."""
    totals = (distinct_orders(orders.where((F.col("order_dt") >= F.lit(lo)) & (F.col("order_dt") < F.lit(hi))))
              .groupBy("city_id").agg(F.sum("final_cost").alias("total")))
    # The window runs over one row per city, so a single partition is bounded.
    w = Window.orderBy(F.desc("total"), "city_id")
    return totals.select(F.row_number().over(w).cast("int").alias("rank"), "city_id", "total")


def user_order_count(orders: DataFrame, user_id: str | None = None) -> DataFrame:
    mine = _pick(orders, "user_id", user_id, busiest_user(orders))
    return mine.agg(F.count_distinct("order_id").alias("count"))


def order_date(orders: DataFrame, order_id: int | None = None) -> DataFrame:
    """Placement time of one order (the smallest id when none is given)."""
    if order_id is None:
        first = orders.agg(F.min("order_id").alias("order_id"))
        hit = orders.join(first, "order_id", "left_semi")
    else:
        hit = orders.where(F.col("order_id") == order_id)
    return hit.dropDuplicates(["order_id"]).select("order_dt")


def orders_since(orders: DataFrame, as_of: dt.date) -> DataFrame:
    start = dt.datetime.combine(as_of, dt.time())
    return orders.where(F.col("order_dt") > F.lit(start)).select("order_id").distinct()


def above_average_dishes(orders: DataFrame, dishes: DataFrame) -> DataFrame:
    """Per dish name, quantity of items whose total sells above the mean item total.

    Totals are aggregated per item before anything is joined, so a hot dish
    costs one partial aggregate, not a skewed shuffle.
    """
    per_item = item_lines(distinct_orders(orders)).groupBy("item").agg(F.sum("count").alias("total"))
    # The summary is a global aggregate, so exactly one row; joining on a
    # constant broadcasts it and lets both sides reuse one per-item exchange.
    stats = per_item.agg(F.sum("total").alias("grand"), F.count(F.lit(1)).alias("items")) \
        .withColumn("_one", F.lit(1))
    above = (per_item.withColumn("_one", F.lit(1)).join(F.broadcast(stats), "_one")
                     .where(F.col("total") * F.col("items") > F.col("grand")).select("item", "total"))
    return (above.join(dishes.select(F.col("object_id").alias("item"), "name"), "item")
                 .groupBy("name").agg(F.sum("total").cast("long").alias("orders_quantity"))
                 .orderBy(F.desc("orders_quantity"), "name"))


def dish_quantity_top(orders: DataFrame, k: int = 20) -> DataFrame:
    """Top ``k`` items by ordered quantity.

    Quantities are exact: a partial aggregate per item, then a bounded top-k
    (``TakeOrderedAndProject``), which is cheaper than a sketch and within
    any error bound.
    """
    per_item = item_lines(distinct_orders(orders)).groupBy("item").agg(F.sum("count").alias("q"))
    return (per_item.orderBy(F.desc("q"), "item").limit(k)
                    .select("item", F.col("q").cast("double").alias("quantity_est")))


def current_status(orders: DataFrame, statuses: DataFrame, user_id: str | None = None,
                   ties: str = "all") -> DataFrame:
    """A user's orders with the status(es) at their latest status time."""
    if ties not in ("all", "one"):
        raise ValueError("ties must be 'all' or 'one'")
    mine = distinct_orders(_pick(orders, "user_id", user_id, busiest_user(orders))) \
        .select("order_id", "order_dt", "final_cost")
    st = distinct_statuses(statuses).join(mine.select("order_id"), "order_id", "left_semi")
    if ties == "one":
        latest = latest_by(st, ["order_id"], ["status_dt", "status_id"])
    else:
        w = Window.partitionBy("order_id")
        latest = st.withColumn("_m", F.max("status_dt").over(w)) \
                   .where(F.col("status_dt") == F.col("_m")).drop("_m")
    return (mine.join(latest, "order_id")
                .select("order_id", "order_dt", "final_cost", "status_id",
                        status_name(F.col("status_id")).alias("status_name")))


def unpaid_orders(orders: DataFrame, statuses: DataFrame, city: int = 1,
                  unit: str = "orders") -> DataFrame:
    """Orders of ``city`` with status rows but none paid: count of orders or of their rows."""
    if unit not in ("orders", "status_rows"):
        raise ValueError("unit must be 'orders' or 'status_rows'")
    per_order = (distinct_statuses(statuses).groupBy("order_id")
                 .agg(F.count(F.lit(1)).alias("rows"),
                      F.max((F.col("status_id") == PAID).cast("int")).alias("paid")))
    city_orders = orders.where(F.col("city_id") == city).select("order_id")
    unpaid = per_order.where(F.col("paid") == 0).join(city_orders, "order_id", "left_semi")
    if unit == "orders":
        return unpaid.agg(F.count(F.lit(1)).alias("count"))
    return unpaid.agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("count"))


def latest_status_all(statuses: DataFrame) -> DataFrame:
    """Current status of every order: latest time, then highest status id."""
    return latest_by(statuses, ["order_id"], ["status_dt", "status_id"]) \
        .select("order_id", "status_id", "status_dt")


def taste_by_age(orders: DataFrame, dishes: DataFrame, users: DataFrame, as_of: dt.date) -> DataFrame:
    """Per age band, spicy, fish and meat as percents of the three flag sums."""
    lines = item_lines(distinct_orders(orders.where(F.to_date("order_dt") < F.lit(as_of))), "user_id")
    joined = (lines.join(dishes.select(F.col("object_id").alias("item"), "spicy", "fish", "meat"), "item")
                   .join(users.select("user_id", "birth_date"), "user_id"))
    banded = joined.withColumn("age", age_band(F.col("birth_date"), as_of))
    sums = banded.groupBy("age").agg(*[F.sum(c).alias(c) for c in ("spicy", "fish", "meat")])
    total = F.col("spicy") + F.col("fish") + F.col("meat")
    return (sums.select("age", *[round_to(ratio_percent(F.col(c), total), 2, 5).alias(c)
                                 for c in ("spicy", "fish", "meat")])
                .orderBy("age"))


def orders_dedupe(orders: DataFrame) -> DataFrame:
    """Orders with identical copies collapsed; two different rows for one id fail the job.

    One aggregate per id keeps the smallest and largest whole row; when they
    differ the ids are reported.
    """
    cols = [c for c in orders.columns if c != "order_id"]
    per = orders.groupBy("order_id").agg(F.min(F.struct(*cols)).alias("lo"),
                                        F.max(F.struct(*cols)).alias("hi"))
    conflicts = per.where(F.col("lo") != F.col("hi")).select("order_id").limit(5).collect()
    if conflicts:
        raise ConstraintViolation(f"orders with conflicting copies: {[r.order_id for r in conflicts]}")
    return per.select("order_id", *[F.col(f"lo.{c}").alias(c) for c in cols])


def fk_orphans(orders: DataFrame, statuses: DataFrame, dishes: DataFrame,
               app_users: DataFrame) -> DataFrame:
    """Foreign keys that point nowhere, with the number of referring rows."""
    known_orders = orders.select("order_id").distinct()
    status_order = (statuses.join(known_orders, "order_id", "left_anti")
                    .groupBy("order_id").count()
                    .select(F.lit("status_order").alias("check"),
                            F.col("order_id").cast("string").alias("missing_key"),
                            F.col("count").alias("rows")))
    per_row_items = orders.select(F.explode(F.array_distinct(F.col("items.item"))).alias("item"))
    item_dish = (per_row_items.join(dishes.select(F.col("object_id").alias("item")), "item", "left_anti")
                 .groupBy("item").count()
                 .select(F.lit("item_dish").alias("check"), F.col("item").cast("string").alias("missing_key"),
                         F.col("count").alias("rows")))
    users = app_users.select(F.trim("user_id").alias("user_id")).where(F.col("user_id").isNotNull())
    order_user = (orders.join(users.distinct(), "user_id", "left_anti")
                  .groupBy("user_id").count()
                  .select(F.lit("order_user").alias("check"), F.col("user_id").alias("missing_key"),
                          F.col("count").alias("rows")))
    return status_order.unionByName(item_dish).unionByName(order_user)


# --------------------------------------------------------------------------- table upkeep


def delete_orders_cascade(orders: DataFrame, statuses: DataFrame,
                          cutoff: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Remove orders placed before ``cutoff`` and every status row of them."""
    deleted = orders.where(F.col("order_dt") < F.lit(cutoff)).select("order_id").distinct()
    kept_orders = orders.join(deleted, "order_id", "left_anti")
    kept_statuses = statuses.join(deleted, "order_id", "left_anti")
    return kept_orders, kept_statuses


def dishes_without_price(dishes: DataFrame) -> DataFrame:
    return dishes.where(~F.exists("prices", lambda p: p["date_end"].isNull()))


def delete_dishes_restrict(dishes: DataFrame, orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(blockers, new dishes): candidates still ordered block the whole delete."""
    cand = dishes_without_price(dishes).select(F.col("object_id").alias("item"))
    lines = item_lines(orders, "order_id").select("order_id", "item")
    blockers = (lines.join(cand, "item", "left_semi")
                     .groupBy(F.col("item").alias("object_id"))
                     .agg(F.count_distinct("order_id").alias("orders")))
    remaining = dishes.join(cand.withColumnRenamed("item", "object_id"), "object_id", "left_anti")
    return blockers, remaining


def renumber_orders(orders: DataFrame, statuses: DataFrame):
    """Number distinct orders 1, 2, ... by (order_dt, order_id) and rewrite references.

    Returns (mapping, orders, statuses, unknown): status rows of unknown orders
    keep their ids and are listed in ``unknown``.
    """
    dist = distinct_orders(orders)
    mapping = assign_keys(dist.select("order_id", "order_dt"), ["order_dt", "order_id"], "new_id") \
        .select(F.col("order_id").alias("old_id"), "new_id")
    new_orders = (dist.join(mapping, dist.order_id == mapping.old_id)
                      .withColumn("order_id", F.col("new_id")).drop("old_id", "new_id"))
    st = statuses.join(mapping, statuses.order_id == mapping.old_id, "left")
    new_statuses = st.select(F.coalesce("new_id", "order_id").alias("order_id"), "status_id", "status_dt")
    unknown = st.where(F.col("new_id").isNull()).select("order_id", "status_id", "status_dt")
    return mapping, new_orders, new_statuses, unknown


def upsert_latest_status(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge status rows into a current-status table; later (then higher) rows win."""
    return latest_status_all(target.select("order_id", "status_id", "status_dt")
                             .unionByName(batch.select("order_id", "status_id", "status_dt")))


def append_orders(existing: DataFrame, batch: DataFrame, as_of: dt.datetime) -> DataFrame:
    """New orders for ``batch`` rows (ordered by ``pos``): ids follow the largest existing id."""
    top = existing.agg(F.coalesce(F.max("order_id"), F.lit(0)).alias("top")).select("top").scalar()
    return batch.select(
        (top + F.col("pos")).cast("long").alias("order_id"),
        F.lit(as_of).cast("timestamp_ntz").alias("order_dt"),
        "user_id", "device_type", F.col("city_id").cast("int").alias("city_id"),
        F.col("total_cost").cast("decimal(14,2)").alias("total_cost"),
        F.col("discount").cast("decimal(14,2)").alias("discount"),
        F.col("final_cost").cast("decimal(14,2)").alias("final_cost"), "items")


def append_orders_run(spark: SparkSession, orders: DataFrame, batch: DataFrame, as_of: dt.datetime,
                      root: str) -> DataFrame:
    """Append ``batch`` to the orders stored under ``root`` and return its orders.

    The stored orders follow ``orders``, which stay as they are. A batch is known
    by its rows and ``as_of``: sent again, it adds nothing and keeps its ids.
    """
    content = batch.agg(F.count("*"), F.sum(F.xxhash64(*batch.columns).cast("decimal(38,0)"))).first()
    batch_id = hashlib.md5(repr((as_of, *content)).encode()).hexdigest()
    earlier = read_batches(spark, root)
    if earlier is None or earlier.where(F.col("batch_id") == batch_id).isEmpty():
        existing = orders.select("order_id")
        if earlier is not None:
            existing = existing.unionByName(earlier.select("order_id"))
        append_batch(root, batch_id, append_orders(existing, batch, as_of))
    stored = read_batches(spark, root)
    return stored.where(F.col("batch_id") == batch_id).drop("items", "batch_id")


def payment_rows(requests: DataFrame, last_payment_id: int, as_of: dt.datetime):
    """(payments, paid statuses) for ``requests`` ordered by ``pos``."""
    payments = requests.select((F.lit(last_payment_id) + F.col("pos")).cast("long").alias("payment_id"),
                               F.col("order_id").cast("long").alias("order_id"),
                               F.col("payment_sum").cast("decimal(14,2)").alias("payment_sum"))
    statuses = requests.select(F.col("order_id").cast("long").alias("order_id"),
                               F.lit(PAID).cast("int").alias("status_id"),
                               F.lit(as_of).cast("timestamp_ntz").alias("status_dt"))
    return payments, statuses


def add_payments_run(spark: SparkSession, requests: DataFrame, as_of: dt.datetime, out_root: str) -> DataFrame:
    """Append the payments and paid statuses of ``requests`` in one commit; return these payments.

    Ids follow the largest one of all payments committed before.
    """
    earlier = read_appended(spark, out_root, "payments")
    last = 0 if earlier is None else earlier.agg(F.max("payment_id")).first()[0] or 0
    payments, statuses = payment_rows(requests, last, as_of)
    version = commit(spark, out_root, {"payments": payments, "order_statuses_appended": statuses})
    return read_committed(spark, out_root, "payments", version)


def payment_range(payments: DataFrame, orders: DataFrame, city: int) -> DataFrame:
    """Largest and smallest payment for orders of ``city``."""
    city_orders = distinct_orders(orders).where(F.col("city_id") == city).select("order_id")
    return (payments.join(city_orders, "order_id", "left_semi")
                    .agg(F.max("payment_sum").alias("max_payment"),
                         F.min("payment_sum").alias("min_payment")))


def partners_in_city(partners: DataFrame, partner_type: str, city_name: str) -> DataFrame:
    """Partners of ``partner_type`` in the city called ``city_name``."""
    return partners.where((F.col("type") == partner_type) & (F.col("city_name") == city_name)).select(
        "id", "chain", "type", "city_id")


def slowest_queries(stats: DataFrame, dbid: int, k: int = 5) -> DataFrame:
    """The ``k`` statements of one database with the most total execution time."""
    return (stats.where(F.col("dbid") == dbid)
                 .orderBy(F.desc("total_exec_time"), "query")
                 .limit(k)
                 .select("query", "calls", "total_exec_time", "min_exec_time", "max_exec_time",
                         "mean_exec_time", "rows"))


# --------------------------------------------------------------------------- jobs

DEFAULT_AS_OF = dt.date(2024, 1, 1)


def avg_dish_price_job(spark: SparkSession, tables_dir: str, rest: str = "",
                       as_of: dt.date = dt.date(2022, 6, 1)) -> DataFrame:
    return avg_dish_price(Tables(spark, tables_dir).dishes, rest, as_of)


def payment_range_job(spark: SparkSession, tables_dir: str, city: int = 1) -> DataFrame:
    t = Tables(spark, tables_dir)
    return payment_range(t.payments, t.delivery_orders, city)


def partners_in_city_job(spark: SparkSession, tables_dir: str, partner_type: str = "Пекарня",
                         city_name: str = "Медоград") -> DataFrame:
    return partners_in_city(Tables(spark, tables_dir).partners, partner_type, city_name)


def current_status_job(spark: SparkSession, tables_dir: str, user_id: str | None = None,
                       ties: str = "all") -> DataFrame:
    t = Tables(spark, tables_dir)
    return current_status(t.delivery_orders, t.order_statuses, user_id, ties)


def users_by_surname_job(spark: SparkSession, tables_dir: str,
                         names: Sequence[str] | None = None) -> DataFrame:
    return users_by_surname(Tables(spark, tables_dir).app_users, names)


def dishes_by_prefix_job(spark: SparkSession, tables_dir: str, prefix: str = "salat") -> DataFrame:
    return dishes_by_prefix(Tables(spark, tables_dir).dishes, prefix)


def unpaid_orders_job(spark: SparkSession, tables_dir: str, city: int = 1,
                      unit: str = "orders") -> DataFrame:
    t = Tables(spark, tables_dir)
    return unpaid_orders(t.delivery_orders, t.order_statuses, city, unit)


def expensive_share_job(spark: SparkSession, tables_dir: str, limit: float = 1000.00) -> DataFrame:
    return expensive_share(Tables(spark, tables_dir).dishes, limit)


def birth_date_window_job(spark: SparkSession, tables_dir: str, city: int = 1,
                          as_of: dt.date = dt.date(1990, 1, 1), days: int = 3) -> DataFrame:
    users, _ = retype_users(Tables(spark, tables_dir).app_users)
    return birth_date_window(users, as_of, city, days)


def birthdays_job(spark: SparkSession, tables_dir: str, city: int = 4,
                  month_day: str = "1231") -> DataFrame:
    users, _ = retype_users(Tables(spark, tables_dir).app_users)
    return birthdays(users, city, month_day)


def category_prices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_prices(Tables(spark, tables_dir).dishes)


def city_sales_rank_job(spark: SparkSession, tables_dir: str,
                        lo: dt.datetime = dt.datetime(2021, 1, 1),
                        hi: dt.datetime = dt.datetime(2021, 1, 2)) -> DataFrame:
    return city_sales_rank(Tables(spark, tables_dir).delivery_orders, lo, hi)


def user_order_count_job(spark: SparkSession, tables_dir: str, user_id: str | None = None) -> DataFrame:
    return user_order_count(Tables(spark, tables_dir).delivery_orders, user_id)


def above_average_dishes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return above_average_dishes(t.delivery_orders, t.dishes)


def order_date_job(spark: SparkSession, tables_dir: str, order_id: int | None = None) -> DataFrame:
    return order_date(Tables(spark, tables_dir).delivery_orders, order_id)


def orders_since_job(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return orders_since(Tables(spark, tables_dir).delivery_orders, as_of)


def taste_by_age_job(spark: SparkSession, tables_dir: str, as_of: dt.date = dt.date(2025, 1, 1),
                     out_root: str | None = None) -> DataFrame:
    """Rebuild the stored taste-by-age report and return it."""
    t = Tables(spark, tables_dir)
    users, _ = retype_users(t.app_users)
    report = taste_by_age(t.delivery_orders, t.dishes, users, as_of)
    root = out_root or f"{output_root(spark)}/delivery/taste_by_age"
    commit(spark, root, {"report": report.coalesce(1)})
    return read_committed(spark, root, "report").orderBy("age")


def dish_quantity_top_job(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    return dish_quantity_top(Tables(spark, tables_dir).delivery_orders, k)


def latest_status_all_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_status_all(Tables(spark, tables_dir).order_statuses)


def status_upsert_job(spark: SparkSession, tables_dir: str,
                      cut: dt.datetime = dt.datetime(2024, 1, 1),
                      out_root: str | None = None) -> DataFrame:
    """Store current statuses before ``cut``, merge the later rows in as a new version."""
    root = out_root or f"{output_root(spark)}/delivery/current_status"
    st = Tables(spark, tables_dir).order_statuses
    commit(spark, root, {"current_status": latest_status_all(st.where(F.col("status_dt") < F.lit(cut)))})
    target = read_committed(spark, root, "current_status")
    merged = upsert_latest_status(target, st.where(F.col("status_dt") >= F.lit(cut)))
    commit(spark, root, {"current_status": merged})
    return read_committed(spark, root, "current_status")


def orders_dedupe_job(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    root = out_root or f"{output_root(spark)}/delivery/orders_dedupe"
    commit(spark, root, {"orders": orders_dedupe(Tables(spark, tables_dir).delivery_orders)})
    return read_committed(spark, root, "orders")


def fk_orphans_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return fk_orphans(t.delivery_orders, t.order_statuses, t.dishes, t.app_users)


def orders_delete_cascade_job(spark: SparkSession, tables_dir: str,
                              cutoff: dt.datetime = dt.datetime(2022, 1, 1),
                              out_root: str | None = None) -> DataFrame:
    root = out_root or f"{output_root(spark)}/delivery/orders_cascade"
    t = Tables(spark, tables_dir)
    kept_orders, kept_statuses = delete_orders_cascade(t.delivery_orders, t.order_statuses, cutoff)
    commit(spark, root, {"orders": kept_orders, "order_statuses": kept_statuses})
    return read_committed(spark, root, "order_statuses")


def dishes_delete_restrict_job(spark: SparkSession, tables_dir: str,
                               out_root: str | None = None) -> DataFrame:
    root = out_root or f"{output_root(spark)}/delivery/dishes"
    t = Tables(spark, tables_dir)
    blockers, remaining = delete_dishes_restrict(t.dishes, t.delivery_orders)
    checkpoint_dir(spark)
    blockers = blockers.checkpoint(eager=True)
    if blockers.limit(1).count() == 0:
        commit(spark, root, {"dishes": remaining})
    return blockers


def order_renumber_job(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    root = out_root or f"{output_root(spark)}/delivery/renumbered"
    t = Tables(spark, tables_dir)
    mapping, new_orders, new_statuses, unknown = renumber_orders(t.delivery_orders, t.order_statuses)
    commit(spark, root, {"order_map": mapping, "orders": new_orders, "order_statuses": new_statuses,
                         "unknown_status_orders": unknown})
    return read_committed(spark, root, "order_map")


# --------------------------------------------------------------------------- DuckDB SQL of each result

DISTINCT_ORDERS_SQL = "(SELECT DISTINCT ON (order_id) * FROM delivery_orders)"

AVG_DISH_PRICE_SQL = f"""
SELECT {exact_mean_sql('p.price', 2, 6, 20)} AS avg_price
FROM (SELECT unnest(prices) AS p FROM dishes WHERE contains(rest_id, ''))
WHERE CAST(p.date_begin AS DATE) <= DATE '2022-06-01'
  AND (p.date_end IS NULL OR CAST(p.date_end AS DATE) >= DATE '2022-06-01')"""

BUSIEST_USER_SQL = """(SELECT user_id FROM delivery_orders GROUP BY user_id
  ORDER BY count(DISTINCT order_id) DESC, user_id LIMIT 1)"""

CURRENT_STATUS_SQL = f"""
WITH mine AS (SELECT DISTINCT order_id, order_dt, final_cost FROM delivery_orders
              WHERE user_id = {BUSIEST_USER_SQL}),
st AS (SELECT DISTINCT * FROM order_statuses WHERE order_id IN (SELECT order_id FROM mine)),
latest AS (SELECT * FROM st WHERE status_dt = (SELECT max(status_dt) FROM st s2 WHERE s2.order_id = st.order_id))
SELECT m.order_id, m.order_dt, m.final_cost, l.status_id,
       CASE l.status_id WHEN 1 THEN 'created' WHEN 2 THEN 'paid' WHEN 3 THEN 'cooking'
         WHEN 4 THEN 'delivering' WHEN 5 THEN 'delivered' WHEN 6 THEN 'cancelled' END AS status_name
FROM mine m JOIN latest l USING (order_id)"""

USERS_BY_SURNAME_SQL = """
WITH t AS (SELECT trim(user_id) AS user_id, trim(first_name) AS first_name, trim(last_name) AS last_name
           FROM app_users),
top AS (SELECT last_name FROM t WHERE last_name IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, last_name LIMIT 3)
SELECT user_id, first_name FROM t WHERE last_name IN (SELECT last_name FROM top) ORDER BY user_id DESC"""

DISHES_BY_PREFIX_SQL = "SELECT object_id, name FROM dishes WHERE starts_with(name, 'salat')"

UNPAID_ORDERS_SQL = """
WITH st AS (SELECT DISTINCT * FROM order_statuses),
per AS (SELECT order_id, count(*) AS n, max(CASE WHEN status_id = 2 THEN 1 ELSE 0 END) AS paid
        FROM st GROUP BY 1)
SELECT count(*) AS count FROM per
WHERE paid = 0 AND order_id IN (SELECT order_id FROM delivery_orders WHERE city_id = 1)"""

EXPENSIVE_SHARE_SQL = """
SELECT CAST(count(*) FILTER (WHERE p.price > 1000.00) AS DOUBLE) / count(*) AS share
FROM (SELECT unnest(prices) AS p FROM dishes) WHERE p.date_end IS NULL"""

RETYPED_USERS_SQL = """
users AS (
  SELECT * FROM (
    SELECT trim(user_id) AS user_id, substr(trim(first_name), 1, 100) AS first_name,
           substr(trim(last_name), 1, 100) AS last_name,
           CASE WHEN regexp_full_match(trim(city_id), '[+-]?[0-9]{1,9}') THEN CAST(trim(city_id) AS INTEGER) END AS city_id,
           trim(gender) AS gender,
           coalesce(try_strptime(trim(birth_date), '%Y-%m-%d %H:%M:%S'),
                    try_strptime(trim(birth_date), '%Y-%m-%d')) AS birth_date,
           coalesce(try_strptime(trim(registration_date), '%Y-%m-%d %H:%M:%S'),
                    try_strptime(trim(registration_date), '%Y-%m-%d')) AS registration_date,
           trim(city_id) AS c0, trim(birth_date) AS b0, trim(registration_date) AS r0
    FROM app_users)
  WHERE coalesce(regexp_full_match(user_id, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}'), false)
    AND NOT (c0 IS NOT NULL AND city_id IS NULL)
    AND (gender IS NULL OR gender IN ('male', 'female'))
    AND NOT (b0 IS NOT NULL AND birth_date IS NULL)
    AND NOT (r0 IS NOT NULL AND registration_date IS NULL)
)"""

USERS_RETYPE_SQL = f"""WITH {RETYPED_USERS_SQL}
SELECT user_id, first_name, last_name, city_id, gender, birth_date, registration_date FROM users"""

BIRTH_DATE_WINDOW_SQL = f"""WITH {RETYPED_USERS_SQL}
SELECT user_id, CAST(DATE '1990-01-01' - CAST(birth_date AS DATE) AS INTEGER) AS days_diff
FROM users WHERE city_id = 1
  AND CAST(birth_date AS DATE) BETWEEN DATE '1989-12-29' AND DATE '1990-01-04'"""

BIRTHDAYS_SQL = f"""WITH {RETYPED_USERS_SQL}
SELECT user_id, first_name, last_name, city_id, gender FROM users
WHERE city_id = 4 AND strftime(birth_date, '%m%d') = '1231'"""

CATEGORY_PRICES_SQL = f"""
WITH cur AS (SELECT fish, meat, spicy, p.price AS price
             FROM (SELECT fish, meat, spicy, unnest(prices) AS p FROM dishes) WHERE p.date_end IS NULL)
SELECT * FROM (
  SELECT 'average price with fish' AS label, (SELECT {exact_mean_sql('price', 2, 6, 20)} FROM cur WHERE fish = 1) AS avg_price
  UNION ALL
  SELECT 'average price with meat', (SELECT {exact_mean_sql('price', 2, 6, 20)} FROM cur WHERE meat = 1)
  UNION ALL
  SELECT 'average price of spicy food', (SELECT {exact_mean_sql('price', 2, 6, 20)} FROM cur WHERE spicy = 1)
) ORDER BY avg_price ASC NULLS LAST, label"""

CITY_SALES_RANK_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY sum(final_cost) DESC, city_id) AS INTEGER) AS rank,
       city_id, CAST(sum(final_cost) AS DECIMAL(24,2)) AS total
FROM {DISTINCT_ORDERS_SQL}
WHERE order_dt >= TIMESTAMP '2021-01-01 00:00:00' AND order_dt < TIMESTAMP '2021-01-02 00:00:00'
GROUP BY city_id"""

USER_ORDER_COUNT_SQL = f"""
SELECT count(DISTINCT order_id) AS count FROM delivery_orders WHERE user_id = {BUSIEST_USER_SQL}"""

ABOVE_AVERAGE_DISHES_SQL = f"""
WITH lines AS (SELECT it.item AS item, it.count AS cnt
               FROM (SELECT unnest(items) AS it FROM {DISTINCT_ORDERS_SQL})),
per AS (SELECT item, sum(cnt) AS total FROM lines GROUP BY 1),
stats AS (SELECT sum(total) AS grand, count(*) AS n FROM per)
SELECT d.name, CAST(sum(p.total) AS BIGINT) AS orders_quantity
FROM per p JOIN dishes d ON d.object_id = p.item, stats s
WHERE p.total * s.n > s.grand
GROUP BY d.name ORDER BY orders_quantity DESC, d.name"""

ORDER_DATE_SQL = """
SELECT DISTINCT order_dt FROM delivery_orders WHERE order_id = (SELECT min(order_id) FROM delivery_orders)"""

ORDERS_SINCE_SQL = """
SELECT DISTINCT order_id FROM delivery_orders WHERE order_dt > TIMESTAMP '2024-01-01 00:00:00'"""

TASTE_BY_AGE_SQL = f"""WITH {RETYPED_USERS_SQL},
lines AS (SELECT o.user_id, it.item AS item
          FROM (SELECT user_id, unnest(items) AS it FROM {DISTINCT_ORDERS_SQL}
                WHERE CAST(order_dt AS DATE) < DATE '2025-01-01') o),
j AS (SELECT l.*, d.spicy, d.fish, d.meat, u.birth_date,
             date_sub('year', u.birth_date, TIMESTAMP '2025-01-01 00:00:00') AS years
      FROM lines l JOIN dishes d ON d.object_id = l.item JOIN users u ON u.user_id = l.user_id),
b AS (SELECT CASE WHEN years IS NULL THEN 100 WHEN years < 20 THEN 20 WHEN years < 30 THEN 30
                  WHEN years < 40 THEN 40 ELSE 100 END AS age, spicy, fish, meat FROM j),
s AS (SELECT age, sum(spicy) AS sp, sum(fish) AS fi, sum(meat) AS me FROM b GROUP BY 1)
SELECT CAST(age AS INTEGER) AS age,
  CAST(CAST((2 * 10000 * sp + (sp + fi + me)) // (2 * (sp + fi + me)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2)) AS spicy,
  CAST(CAST((2 * 10000 * fi + (sp + fi + me)) // (2 * (sp + fi + me)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2)) AS fish,
  CAST(CAST((2 * 10000 * me + (sp + fi + me)) // (2 * (sp + fi + me)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2)) AS meat
FROM s ORDER BY age"""

LATEST_STATUS_ALL_SQL = """
SELECT order_id, arg_max(status_id, (status_dt, status_id)) AS status_id, max(status_dt) AS status_dt
FROM order_statuses GROUP BY order_id"""

ORDERS_DEDUPE_SQL = "SELECT DISTINCT * FROM delivery_orders"

FK_ORPHANS_SQL = """
SELECT 'status_order' AS "check", CAST(order_id AS VARCHAR) AS missing_key, count(*) AS rows
FROM order_statuses WHERE order_id NOT IN (SELECT order_id FROM delivery_orders) GROUP BY order_id
UNION ALL
SELECT 'item_dish', CAST(item AS VARCHAR), count(*)
FROM (SELECT unnest(list_distinct([x.item FOR x IN items])) AS item FROM delivery_orders)
WHERE item NOT IN (SELECT object_id FROM dishes) GROUP BY item
UNION ALL
SELECT 'order_user', user_id, count(*) FROM delivery_orders
WHERE user_id NOT IN (SELECT trim(user_id) FROM app_users WHERE user_id IS NOT NULL) GROUP BY user_id"""

ORDERS_DELETE_CASCADE_SQL = """
SELECT * FROM order_statuses
WHERE order_id NOT IN (SELECT order_id FROM delivery_orders WHERE order_dt < TIMESTAMP '2022-01-01 00:00:00')"""

DISHES_DELETE_RESTRICT_SQL = """
WITH cand AS (SELECT object_id FROM dishes WHERE NOT list_bool_or([p.date_end IS NULL FOR p IN prices])
                                             OR len(prices) = 0),
lines AS (SELECT order_id, unnest(items).item AS item FROM delivery_orders)
SELECT item AS object_id, count(DISTINCT order_id) AS orders FROM lines
WHERE item IN (SELECT object_id FROM cand) GROUP BY item"""

ORDER_RENUMBER_SQL = f"""
SELECT order_id AS old_id, row_number() OVER (ORDER BY order_dt, order_id) AS new_id
FROM {DISTINCT_ORDERS_SQL}"""

STATUS_UPSERT_SQL = LATEST_STATUS_ALL_SQL

PAYMENT_RANGE_SQL = """
SELECT max(payment_sum) AS max_payment, min(payment_sum) AS min_payment
FROM payments WHERE order_id IN (SELECT order_id FROM delivery_orders WHERE city_id = 1)"""

PARTNERS_IN_CITY_SQL = """
SELECT id, chain, type, city_id FROM partners WHERE type = 'Пекарня' AND city_name = 'Медоград'"""
