"""Car sales: normalize a flat sales export and report on it.

The export has one row per sale with the car as ``'Brand Model words,
colour'`` text. ``kept_sales`` splits that text and drops rows no order can be
built from; ``clean_orders`` collapses repeated sales and attaches each car's
consumption, each brand's country and each customer's discount; ``normalize``
assigns integer ids, checks keys and writes the six tables. The reports read
the cleaned orders, so they need no writes and no joins back to id tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.numeric import exact_mean, ratio_percent, round_to
from quarry.functions.text import split_descriptor
from quarry.operators.keys import assign_keys
from quarry.operators.quality import (ConstraintViolation, first_failure, require_foreign_key,
                                      require_unique, rule_violations)
from quarry.plans.sqltext import exact_mean_sql
from quarry.session import output_root
from quarry.sources.csv_files import read_csv
from quarry.sources.store import commit, read_committed
from quarry.sources.tables import SCHEMAS, read_table

# --------------------------------------------------------------------------- splitting


def split_auto(raw: DataFrame) -> DataFrame:
    """One row per sale: id, brand, model, color and whether the text was well formed."""
    parts = split_descriptor(F.col("auto"))
    return raw.select("id", parts.brand.alias("brand"), parts.model.alias("model"),
                      parts.color.alias("color"), parts.valid.alias("valid"))


def _with_parts(raw: DataFrame) -> DataFrame:
    parts = split_descriptor(F.col("auto"))
    return raw.withColumns({"brand": parts.brand, "model": parts.model,
                            "color": parts.color, "auto_ok": parts.valid})


def _row_rules() -> dict:
    """Rules a raw sale must satisfy, in the order rejections are reported."""
    return {
        "auto_malformed": F.col("auto_ok"),
        "name_missing": F.col("person_name").isNotNull(),
        "phone_missing": F.col("phone").isNotNull(),
        "price_missing": F.col("price").isNotNull(),
        "price_negative": F.col("price") >= 0,
        "date_missing": F.col("date").isNotNull(),
        "discount_range": F.col("discount").between(0, 100),
    }


def sale_rule_violations(raw: DataFrame) -> DataFrame:
    """Every (id, rule) a raw sale breaks, including brand-origin conflicts.

    A brand whose rows carry two or more distinct non-null origins marks every
    one of its rows that has an origin. The per-brand origin count is a
    grouped aggregate joined back, so a hot brand is pre-aggregated map-side.
    """
    parts = _with_parts(raw)
    per_row = rule_violations(parts, ["id"], _row_rules())
    conflicted = (parts.where(F.col("brand").isNotNull())
                       .groupBy("brand")
                       .agg(F.count_distinct("brand_origin").alias("origins"))
                       .where(F.col("origins") > 1)
                       .select("brand"))
    origin = (parts.where(F.col("brand_origin").isNotNull())
                   .join(conflicted, "brand", "left_semi")
                   .select("id", F.lit("origin_conflict").alias("rule")))
    return per_row.unionByName(origin)


def load_csv(spark: SparkSession, path: str, out_root: str) -> DataFrame:
    """Load the sales export at ``path`` as the raw sales table under ``out_root``.

    A bad line fails the load before anything is written, so the table stays as it was.
    """
    version = commit(spark, out_root, {"car_sales_raw": read_csv(spark, path, SCHEMAS["car_sales_raw"])})
    return read_committed(spark, out_root, "car_sales_raw", version)


# --------------------------------------------------------------------------- normalizing


@dataclass
class CarsModel:
    orders: DataFrame       # one row per order, denormalized
    quarantine: DataFrame   # rejected raw rows with the first failing rule
    cars: DataFrame         # (brand, model, gasoline_consumption)
    brands: DataFrame       # (brand, country)
    customers: DataFrame    # (person_name, phone, discount)


def kept_sales(raw: DataFrame) -> DataFrame:
    """Raw sales an order can be built from, with brand, model and color split out."""
    parts = _with_parts(raw)
    return parts.where(first_failure(_row_rules()).isNull())


def model_sales(raw: DataFrame) -> CarsModel:
    parts = _with_parts(raw).withColumn("reason", first_failure(_row_rules()))
    quarantine = parts.where(F.col("reason").isNotNull()).drop("brand", "model", "color", "auto_ok")
    kept = parts.where(F.col("reason").isNull())
    # Sales that differ in more than the raw id can still be one order, see below.
    sales = kept.drop("id", "reason", "auto_ok").distinct()
    cars = (sales.groupBy("brand", "model")
                 .agg(F.count_distinct("gasoline_consumption").alias("values"),
                      F.max("gasoline_consumption").alias("gasoline_consumption")))
    brands = sales.groupBy("brand").agg(F.min("brand_origin").alias("country"))
    customers = (sales.groupBy("person_name", "phone")
                      .agg(F.min(F.coalesce("discount", F.lit(0))).cast("decimal(5,2)")
                           .alias("discount")))
    # The same customer, car, date, price and colour are one order, whatever else the rows say.
    orders = (sales.select("person_name", "phone", "brand", "model", "date", "price", "color").distinct()
                   .join(cars.drop("values"), ["brand", "model"])
                   .join(brands, "brand")
                   .join(customers, ["person_name", "phone"])
                   .select("person_name", "phone", "brand", "model", "gasoline_consumption",
                           "country", "discount", F.col("date").alias("order_date"),
                           "price", "color"))
    return CarsModel(orders, quarantine, cars, brands, customers)


def clean_orders(raw: DataFrame) -> DataFrame:
    """The orders the normalization keeps, one row each, denormalized.

    Fails when one car carries two different consumption figures.
    """
    model = model_sales(raw)
    conflict = model.cars.where(F.col("values") > 1).select("brand", "model").limit(5).collect()
    if conflict:
        raise ConstraintViolation(f"cars with two consumption values: {[tuple(r) for r in conflict]}")
    return model.orders


def normalize(spark: SparkSession, raw: DataFrame, out_root: str) -> dict[str, DataFrame]:
    """Build, check and write countries, brands, cars, customers, discounts and orders.

    Ids are consecutive integers in natural-key order, so a rerun over the
    same export yields the same ids; every run writes a new committed version
    that replaces the previous one for readers.
    """
    model = model_sales(raw)
    orders = clean_orders(raw)
    countries = assign_keys(model.brands.where(F.col("country").isNotNull())
                            .select(F.col("country")).distinct(), ["country"])
    brands = assign_keys(model.brands, ["brand"])
    car_brands = (brands.join(countries.withColumnRenamed("id", "country_id"), "country", "left")
                        .select("id", "brand", "country_id"))
    cars = (assign_keys(model.cars.drop("values"), ["brand", "model"])
            .join(brands.select(F.col("id").alias("brand_id"), "brand"), "brand")
            .select("id", "brand_id", "model", "gasoline_consumption"))
    cust = assign_keys(model.customers, ["person_name", "phone"])
    customers = cust.select("id", "person_name", "phone")
    discounts = cust.select(F.col("id").alias("customer_id"), "discount") \
        .withColumn("id", F.col("customer_id")).select("id", "customer_id", "discount")
    keyed = (orders
             .join(cust.select(F.col("id").alias("customer_id"), "person_name", "phone"),
                   ["person_name", "phone"])
             .join(cars.join(brands.select(F.col("id").alias("brand_id"), "brand"), "brand_id")
                       .select(F.col("id").alias("car_id"), "brand", "model"),
                   ["brand", "model"]))
    orders_t = assign_keys(
        keyed.select("customer_id", "car_id", "order_date", "price", "color"),
        ["order_date", "customer_id", "car_id", "price", "color"])
    tables = {"countries": countries.select("id", "country"), "car_brands": car_brands,
              "cars": cars, "customers": customers, "customer_discounts": discounts,
              "orders": orders_t.select("id", "customer_id", "car_id", "order_date",
                                        "price", "color"),
              "quarantine": model.quarantine}
    for name, df in tables.items():
        tables[name] = df.checkpoint(eager=True)
    for name in ("countries", "car_brands", "cars", "customers", "customer_discounts", "orders"):
        require_unique(tables[name], ["id"], name)
    require_unique(tables["countries"], ["country"], "countries")
    require_unique(tables["car_brands"], ["brand"], "car_brands")
    require_unique(tables["customer_discounts"], ["customer_id"], "customer_discounts")
    require_foreign_key(tables["car_brands"], tables["countries"], ["country_id"], ["id"], "car_brands")
    require_foreign_key(tables["cars"], tables["car_brands"], ["brand_id"], ["id"], "cars")
    require_foreign_key(tables["customer_discounts"], tables["customers"], ["customer_id"], ["id"],
                        "customer_discounts")
    require_foreign_key(tables["orders"], tables["customers"], ["customer_id"], ["id"], "orders")
    require_foreign_key(tables["orders"], tables["cars"], ["car_id"], ["id"], "orders")
    commit(spark, out_root, tables)
    return tables


def orders_view(tables: dict[str, DataFrame]) -> DataFrame:
    """Join the normalized tables back into one denormalized row per order."""
    return (tables["orders"].alias("o")
            .join(tables["customers"].alias("c"), F.col("o.customer_id") == F.col("c.id"))
            .join(tables["customer_discounts"].alias("d"), F.col("d.customer_id") == F.col("c.id"))
            .join(tables["cars"].alias("k"), F.col("o.car_id") == F.col("k.id"))
            .join(tables["car_brands"].alias("b"), F.col("k.brand_id") == F.col("b.id"))
            .join(tables["countries"].alias("n"), F.col("b.country_id") == F.col("n.id"), "left")
            .select("c.person_name", "c.phone", "b.brand", "k.model", "k.gasoline_consumption",
                    "n.country", "d.discount", "o.order_date", "o.price", "o.color"))


def normalize_job(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Normalize the export in ``tables_dir`` into ``out_root`` and return the orders."""
    root = out_root or f"{output_root(spark)}/cars"
    raw = read_table(spark, tables_dir, "car_sales_raw")
    normalize(spark, raw, root)
    tables = {n: read_committed(spark, root, n) for n in
              ("countries", "car_brands", "cars", "customers", "customer_discounts", "orders")}
    return orders_view(tables)


# --------------------------------------------------------------------------- reports


def missing_consumption_pct(raw: DataFrame) -> DataFrame:
    """Percent of distinct (brand, model, consumption) cars without a consumption figure."""
    cars = kept_sales(raw).select("brand", "model", "gasoline_consumption").distinct()
    return cars.agg(round_to(ratio_percent(F.count_if(F.col("gasoline_consumption").isNull()),
                                           F.count(F.lit(1))), 2, 5)
                    .alias("nulls_percentage_gasoline_consumption"))


def avg_price_brand_year(orders: DataFrame) -> DataFrame:
    return (orders.groupBy(F.col("brand").alias("brand_name"),
                           F.year("order_date").alias("year"))
                  .agg(round_to(exact_mean("price"), 2, 19).alias("price_avg"))
                  .orderBy("brand_name", "year"))


def avg_price_month(orders: DataFrame) -> DataFrame:
    return (orders.groupBy(F.month("order_date").alias("month"), F.year("order_date").alias("year"))
                  .agg(round_to(exact_mean("price"), 2, 19).alias("price_avg"))
                  .orderBy("year", "month"))


def cars_by_customer(orders: DataFrame) -> DataFrame:
    """Per buyer name, the sorted ', '-joined list of 'brand model' over its orders."""
    entry = F.concat_ws(" ", "brand", "model")
    return (orders.groupBy(F.col("person_name").alias("person"))
                  .agg(F.array_join(F.array_sort(F.collect_list(entry)), ", ").alias("cars"))
                  .orderBy("person"))


def list_price_range(orders: DataFrame) -> DataFrame:
    """Max and min undiscounted price per brand country; a 100% discount fails the job."""
    listed = F.col("price") * F.lit(100) / (F.lit(100) - F.col("discount"))
    return (orders.where(F.col("country").isNotNull())
                  .groupBy("country")
                  .agg(round_to(F.max(listed), 2, 21).alias("price_max"),
                       round_to(F.min(listed), 2, 21).alias("price_min")))


def customers_by_prefix(raw: DataFrame, prefix: str = "+1") -> DataFrame:
    customers = kept_sales(raw).select("person_name", "phone")
    return (customers.where(F.col("phone").startswith(prefix))
                     .agg(F.count_distinct("person_name").alias("count")))


# --------------------------------------------------------------------------- jobs


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "car_sales_raw")


def auto_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_auto(_raw(spark, tables_dir))


def sales_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sale_rule_violations(_raw(spark, tables_dir))


def missing_consumption_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return missing_consumption_pct(_raw(spark, tables_dir))


def avg_price_brand_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return avg_price_brand_year(clean_orders(_raw(spark, tables_dir)))


def avg_price_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return avg_price_month(clean_orders(_raw(spark, tables_dir)))


def cars_by_customer_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cars_by_customer(clean_orders(_raw(spark, tables_dir)))


def list_price_range_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return list_price_range(clean_orders(_raw(spark, tables_dir)))


def customers_by_prefix_job(spark: SparkSession, tables_dir: str, prefix: str = "+1") -> DataFrame:
    return customers_by_prefix(_raw(spark, tables_dir), prefix)


# --------------------------------------------------------------------------- DuckDB SQL of each result

# Kept sales with the descriptor split, as DuckDB SQL over car_sales_raw.
KEPT_SALES_SQL = """
split AS (
  SELECT *, strpos(auto, ' ') AS sp, strpos(auto, ',') AS cm FROM car_sales_raw
), kept AS (
  SELECT id, substr(auto, 1, sp - 1) AS brand, substr(auto, sp + 1, cm - sp - 1) AS model,
         CASE WHEN substr(auto, cm + 1, 1) = ' ' THEN substr(auto, cm + 2) ELSE substr(auto, cm + 1) END AS color,
         gasoline_consumption, price, date, person_name, phone, discount, brand_origin
  FROM split
  WHERE sp > 0 AND cm > 0 AND sp < cm AND person_name IS NOT NULL AND phone IS NOT NULL
    AND price IS NOT NULL AND price >= 0 AND date IS NOT NULL
    AND (discount IS NULL OR discount BETWEEN 0 AND 100)
), sales AS (
  SELECT DISTINCT brand, model, color, gasoline_consumption, price, date, person_name, phone,
         discount, brand_origin FROM kept
), orders AS (
  SELECT s.person_name, s.phone, s.brand, s.model, c.gc AS gasoline_consumption,
         b.country, d.discount, s.date AS order_date, s.price, s.color
  FROM (SELECT DISTINCT person_name, phone, brand, model, date, price, color FROM sales) s
  JOIN (SELECT brand, model, max(gasoline_consumption) AS gc FROM sales GROUP BY 1, 2) c
    USING (brand, model)
  JOIN (SELECT brand, min(brand_origin) AS country FROM sales GROUP BY 1) b USING (brand)
  JOIN (SELECT person_name, phone, CAST(min(coalesce(discount, 0)) AS DECIMAL(5,2)) AS discount
        FROM sales GROUP BY 1, 2) d USING (person_name, phone)
)"""

AVG_PRICE_BRAND_YEAR_SQL = f"""WITH {KEPT_SALES_SQL}
SELECT brand AS brand_name, CAST(year(order_date) AS INTEGER) AS year,
       {exact_mean_sql('price', 12, 2, 19)} AS price_avg
FROM orders GROUP BY 1, 2 ORDER BY 1, 2"""

AVG_PRICE_MONTH_SQL = f"""WITH {KEPT_SALES_SQL}
SELECT CAST(month(order_date) AS INTEGER) AS month, CAST(year(order_date) AS INTEGER) AS year,
       {exact_mean_sql('price', 12, 2, 19)} AS price_avg
FROM orders GROUP BY 1, 2 ORDER BY 2, 1"""

CARS_BY_CUSTOMER_SQL = f"""WITH {KEPT_SALES_SQL}
SELECT person_name AS person,
       string_agg(brand || ' ' || model, ', ' ORDER BY brand || ' ' || model) AS cars
FROM orders GROUP BY 1 ORDER BY 1"""

LIST_PRICE_RANGE_SQL = f"""WITH {KEPT_SALES_SQL}
SELECT country,
       CAST(round(max(price * 100 / (100 - discount)), 2) AS DECIMAL(21,2)) AS price_max,
       CAST(round(min(price * 100 / (100 - discount)), 2) AS DECIMAL(21,2)) AS price_min
FROM orders WHERE country IS NOT NULL GROUP BY 1"""

CUSTOMERS_BY_PREFIX_SQL = f"""WITH {KEPT_SALES_SQL}
SELECT count(DISTINCT person_name) AS count FROM kept WHERE starts_with(phone, '+1')"""

MISSING_CONSUMPTION_PCT_SQL = f"""WITH {KEPT_SALES_SQL}, cars AS (
  SELECT DISTINCT brand, model, gasoline_consumption FROM kept)
SELECT CAST(CAST((2 * 10000 * count(*) FILTER (WHERE gasoline_consumption IS NULL) + count(*))
                 // (2 * count(*)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2))
       AS nulls_percentage_gasoline_consumption
FROM cars"""

AUTO_SPLIT_SQL = """
WITH split AS (SELECT id, auto, strpos(auto, ' ') AS sp, strpos(auto, ',') AS cm FROM car_sales_raw)
SELECT id,
       CASE WHEN ok THEN substr(auto, 1, sp - 1) END AS brand,
       CASE WHEN ok THEN substr(auto, sp + 1, cm - sp - 1) END AS model,
       CASE WHEN ok THEN CASE WHEN substr(auto, cm + 1, 1) = ' ' THEN substr(auto, cm + 2)
                              ELSE substr(auto, cm + 1) END END AS color,
       ok AS valid
FROM (SELECT *, coalesce(sp > 0 AND cm > 0 AND sp < cm, false) AS ok FROM split)"""

SALES_QUALITY_SQL = """
WITH split AS (
  SELECT *, strpos(auto, ' ') AS sp, strpos(auto, ',') AS cm FROM car_sales_raw
), parts AS (
  SELECT *, coalesce(sp > 0 AND cm > 0 AND sp < cm, false) AS ok,
         CASE WHEN coalesce(sp > 0 AND cm > 0 AND sp < cm, false) THEN substr(auto, 1, sp - 1) END AS brand
  FROM split
), conflicted AS (
  SELECT brand FROM parts WHERE brand IS NOT NULL GROUP BY brand HAVING count(DISTINCT brand_origin) > 1
)
SELECT id, 'auto_malformed' AS rule FROM parts WHERE NOT ok
UNION ALL SELECT id, 'name_missing' FROM parts WHERE person_name IS NULL
UNION ALL SELECT id, 'phone_missing' FROM parts WHERE phone IS NULL
UNION ALL SELECT id, 'price_missing' FROM parts WHERE price IS NULL
UNION ALL SELECT id, 'price_negative' FROM parts WHERE price < 0
UNION ALL SELECT id, 'date_missing' FROM parts WHERE date IS NULL
UNION ALL SELECT id, 'discount_range' FROM parts WHERE discount < 0 OR discount > 100
UNION ALL SELECT id, 'origin_conflict' FROM parts
  WHERE brand_origin IS NOT NULL AND brand IN (SELECT brand FROM conflicted)"""
