"""Declared schemas of the raw business tables and their readers.

Raw tables are read with these schemas instead of inferring them, so a file
whose columns drift fails at the scan rather than deep inside a job. Each
table lives at ``<tables_dir>/<name>.parquet`` (a file or a folder of parts).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_PRICE_PERIOD = T.StructType([
    T.StructField("price", T.DecimalType(14, 2)),
    T.StructField("date_begin", T.TimestampNTZType()),
    T.StructField("date_end", T.TimestampNTZType()),
])

_ORDER_ITEM = T.StructType([
    T.StructField("item", T.LongType()),
    T.StructField("count", T.LongType()),
])

_POINT = T.StructType([
    T.StructField("lon", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
])

_STOP = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("station_id", T.LongType()),
    T.StructField("station_code", T.LongType()),
    T.StructField("station_name", T.StringType()),
    T.StructField("station_rw", T.StringType()),
    T.StructField("date_arrival", T.DateType()),
])


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "car_sales_raw": _schema(
        ("id", T.LongType()), ("auto", T.StringType()),
        ("gasoline_consumption", T.DecimalType(3, 1)),
        ("price", T.DecimalType(19, 12)), ("date", T.DateType()),
        ("person_name", T.StringType()), ("phone", T.StringType()),
        ("discount", T.ShortType()), ("brand_origin", T.StringType())),
    "cafe_reports": _schema(
        ("report_date", T.DateType()), ("cafe_name", T.StringType()),
        ("type", T.StringType()), ("avg_check", T.DecimalType(6, 2)),
        ("manager", T.StringType()), ("manager_phone", T.StringType()),
        ("longitude", T.DoubleType()), ("latitude", T.DoubleType())),
    "cafe_menus": _schema(("cafe_name", T.StringType()), ("menu", T.StringType())),
    "districts": _schema(
        ("district_name", T.StringType()),
        ("district_geom", T.ArrayType(T.ArrayType(T.ArrayType(_POINT))))),
    "employees": _schema(
        ("id", T.StringType()), ("name", T.StringType()), ("rate", T.IntegerType())),
    "projects": _schema(
        ("id", T.StringType()), ("estimated_time", T.IntegerType()),
        ("is_active", T.BooleanType())),
    "work_logs": _schema(
        ("employee_id", T.StringType()), ("project_id", T.StringType()),
        ("work_date", T.DateType()), ("work_hours", T.IntegerType()),
        ("required_review", T.BooleanType()), ("is_paid", T.BooleanType())),
    "dishes": _schema(
        ("object_id", T.LongType()), ("name", T.StringType()),
        ("rest_id", T.StringType()), ("spicy", T.IntegerType()),
        ("fish", T.IntegerType()), ("meat", T.IntegerType()),
        ("prices", T.ArrayType(_PRICE_PERIOD))),
    "delivery_orders": _schema(
        ("order_id", T.LongType()), ("order_dt", T.TimestampNTZType()),
        ("user_id", T.StringType()), ("device_type", T.StringType()),
        ("city_id", T.IntegerType()), ("total_cost", T.DecimalType(14, 2)),
        ("discount", T.DecimalType(14, 2)), ("final_cost", T.DecimalType(14, 2)),
        ("items", T.ArrayType(_ORDER_ITEM))),
    "order_statuses": _schema(
        ("order_id", T.LongType()), ("status_id", T.IntegerType()),
        ("status_dt", T.TimestampNTZType())),
    "app_users": _schema(
        ("user_id", T.StringType()), ("first_name", T.StringType()),
        ("last_name", T.StringType()), ("city_id", T.StringType()),
        ("gender", T.StringType()), ("birth_date", T.StringType()),
        ("registration_date", T.StringType())),
    "user_logs": _schema(
        ("log_id", T.LongType()), ("visitor_uuid", T.StringType()),
        ("user_id", T.StringType()), ("event", T.StringType()),
        ("datetime", T.TimestampNTZType()), ("log_date", T.DateType())),
    "partners": _schema(
        ("id", T.StringType()), ("chain", T.StringType()), ("type", T.StringType()),
        ("city_id", T.LongType()), ("city_name", T.StringType())),
    "payments": _schema(
        ("payment_id", T.LongType()), ("order_id", T.LongType()), ("payment_sum", T.DecimalType(14, 2))),
    "rail_shipments": _schema(
        ("id", T.LongType()), ("datetime", T.TimestampNTZType()), ("freight", T.StringType()),
        ("sender_id", T.LongType()), ("receiver_id", T.LongType()), ("sender_name", T.StringType()),
        ("receiver_name", T.StringType()), ("speed_id", T.LongType()), ("stops", T.ArrayType(_STOP))),
    "rail_couplings": _schema(
        ("id", T.LongType()), ("train_id", T.LongType()), ("train_number", T.StringType()),
        ("departure_station", T.LongType()), ("arrival_station", T.LongType()),
        ("departure_date", T.TimestampNTZType()), ("arrival_date", T.TimestampNTZType()),
        ("car_number", T.LongType()), ("car_type", T.StringType()), ("date_entry", T.DateType()),
        ("attach_date", T.TimestampNTZType()), ("detach_date", T.TimestampNTZType()),
        ("shipment_id", T.LongType())),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema (any other table as stored)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


class Tables:
    """Lazy accessor for the raw tables of one folder: ``Tables(spark, d).dishes``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)
