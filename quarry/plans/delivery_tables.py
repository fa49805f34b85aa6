"""Food delivery: flat tables from the nested exports, and payments checked against orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.quality import require_foreign_key, require_unique
from quarry.plans.delivery import PAID, distinct_orders
from quarry.session import job_folder
from quarry.sources.store import commit, read_committed
from quarry.sources.tables import Tables


def flat_tables(orders: DataFrame, dishes: DataFrame) -> dict[str, DataFrame]:
    """Orders, order lines, dishes and dish prices; the elements of each list are numbered from 1.

    Orders without lines and dishes without prices stay, as do lines of unknown dishes.
    """
    once = distinct_orders(orders)
    lines = once.select("order_id", F.posexplode("items").alias("place", "line"))
    prices = dishes.select("object_id", F.posexplode("prices").alias("place", "period"))
    return {
        "orders": once.drop("items"),
        "order_items": lines.select("order_id", (F.col("place") + 1).alias("line_no"), "line.item", "line.count"),
        "dishes": dishes.drop("prices"),
        "dishes_prices": prices.select("object_id", (F.col("place") + 1).alias("price_no"), "period.*"),
    }


def normalize_job(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Write the flat tables as a new version, check their keys and return the order lines."""
    root = out_root or job_folder(spark, "delivery/flat", tables_dir)
    t = Tables(spark, tables_dir)
    tables = {name: df.checkpoint() for name, df in flat_tables(t.delivery_orders, t.dishes).items()}
    require_unique(tables["orders"], ["order_id"], "orders")
    require_unique(tables["order_items"], ["order_id", "line_no"], "order_items")
    require_unique(tables["dishes"], ["object_id"], "dishes")
    require_unique(tables["dishes_prices"], ["object_id", "price_no"], "dishes_prices")
    require_foreign_key(tables["order_items"], tables["orders"], ["order_id"], None, "order_items")
    require_foreign_key(tables["dishes_prices"], tables["dishes"], ["object_id"], None, "dishes_prices")
    return read_committed(spark, root, "order_items", commit(spark, root, tables))


def payment_reconciliation(payments: DataFrame, orders: DataFrame, statuses: DataFrame) -> DataFrame:
    """What each order cost, what was paid for it, whether that was recorded, and the first thing that is wrong."""
    due = distinct_orders(orders).select("order_id", F.col("final_cost").alias("due"), F.lit(True).alias("known"))
    paid = payments.dropDuplicates(["payment_id"]).groupBy("order_id").agg(
        F.count("*").alias("payments"), F.sum("payment_sum").cast("decimal(24,2)").alias("paid"))
    recorded = statuses.where(F.col("status_id") == PAID).select("order_id").distinct().withColumn("recorded", F.lit(True))
    both = (due.join(paid, "order_id", "full_outer").join(recorded, "order_id", "left")
            .select("order_id", "due", "known", F.coalesce("payments", F.lit(0)).alias("payments"),
                    F.coalesce("paid", F.lit(0)).cast("decimal(24,2)").alias("paid"),
                    F.coalesce("recorded", F.lit(False)).alias("has_paid_status")))
    none = F.col("payments") == 0
    verdict = (F.when(F.col("known").isNull(), "unknown order")
               .when(none & ~F.col("has_paid_status"), "unpaid")
               .when(none, "payment missing")
               .when(~F.col("has_paid_status"), "status missing")
               .when(F.col("paid") < F.col("due"), "underpaid")
               .when(F.col("paid") > F.col("due"), "overpaid").otherwise("settled"))
    return both.select("order_id", "due", "payments", "paid", "has_paid_status", verdict.alias("verdict"))


def payment_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return payment_reconciliation(t.payments, t.delivery_orders, t.order_statuses)


# --------------------------------------------------------------------------- DuckDB SQL of each result

ORDER_ITEMS_SQL = """
WITH o AS (SELECT DISTINCT ON (order_id) order_id, items FROM delivery_orders),
l AS (SELECT order_id, unnest(items) AS it, unnest(range(1, len(items) + 1)) AS line_no FROM o)
SELECT order_id, CAST(line_no AS INTEGER) AS line_no, it.item, it.count FROM l"""

PAYMENT_RECONCILIATION_SQL = """
WITH o AS (SELECT DISTINCT order_id, final_cost AS due FROM delivery_orders),
p AS (SELECT order_id, count(*) AS payments, sum(payment_sum) AS paid
      FROM (SELECT DISTINCT ON (payment_id) * FROM payments) GROUP BY 1),
b AS (SELECT order_id, due, coalesce(payments, 0) AS payments, CAST(coalesce(paid, 0) AS DECIMAL(24,2)) AS paid,
             order_id IN (SELECT order_id FROM order_statuses WHERE status_id = 2) AS has_paid_status
      FROM o FULL JOIN p USING (order_id))
SELECT *, CASE WHEN order_id NOT IN (SELECT order_id FROM o) THEN 'unknown order'
               WHEN payments = 0 THEN CASE WHEN has_paid_status THEN 'payment missing' ELSE 'unpaid' END
               WHEN NOT has_paid_status THEN 'status missing' WHEN paid < due THEN 'underpaid'
               WHEN paid > due THEN 'overpaid' ELSE 'settled' END AS verdict
FROM b"""
