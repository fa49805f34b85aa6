"""Rail freight: registering cars, loading rolling stock, coupling conflicts, station retirement.

``register_cars`` takes the car types and entry dates that come with couplings;
a type that the sender left out gets the default, an explicit null is rejected.

``load_rolling_stock`` upserts a batch of car types, cars, passports, trains
and couplings into the current tables (natural keys: car type, car number,
train number, (train, car)), assigns ids to new rows after the largest
existing id, applies defaults, checks keys and rules, and links shipments to
the couplings that carry them. ``retire_stations`` deletes stations and either
cascades to their routes or refuses while any route refers to one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.defaults import fill_omitted
from quarry.operators.intervals import join_covering
from quarry.operators.keys import assign_keys
from quarry.operators.maintenance import delete_cascade, delete_restrict, upsert
from quarry.operators.quality import require_foreign_key, require_rules, require_unique
from quarry.operators.relational import latest_by
from quarry.session import job_folder
from quarry.sources.store import commit, latest_version, read_committed
from quarry.sources.tables import Tables

DEFAULT_CAR_TYPE = 1
# Names of the car types.
CAR_TYPES = {1: "вагон", 2: "локомотив", 3: "полувагон", 4: "рефрижератор", 5: "технический"}

TABLES = {
    "car_types": "car_type short, car_type_name string",
    "cars": "id long, car_number long, car_type_id short",
    "cars_passports": "id long, car_id long, date_entry date",
    "trains": "id long, train_number string, departure_station long, departure_date timestamp_ntz, "
              "arrival_station long, arrival_date timestamp_ntz",
    "cars_in_trains": "id long, train_id long, car_id long, attach_date timestamp_ntz, "
                      "detach_date timestamp_ntz, shipment_id long",
}


def _new_ids(current: DataFrame, batch: DataFrame, key: str, id_col: str = "id") -> DataFrame:
    """Ids for batch rows whose natural key is new: after the largest current id, in key order."""
    top = current.agg(F.coalesce(F.max(id_col), F.lit(0)).alias("t")).select("t").scalar()
    fresh = batch.join(current.select(key), key, "left_anti").select(key).distinct()
    return assign_keys(fresh, [key], "_rank").select(key, (F.col("_rank") + top).alias(id_col))


def upsert_keyed(current: DataFrame, batch: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """Upsert on natural ``key`` keeping surrogate ids; new keys get new ids."""
    ids = _new_ids(current, batch, key)
    keyed = batch.drop("id").join(current.select(key, "id"), key, "left").join(
        ids.withColumnRenamed("id", "_nid"), key, "left").withColumn("id", F.coalesce("id", "_nid")).drop("_nid")
    return upsert(current, keyed.select(current.columns), [key], cols)


def load_rolling_stock(current: dict[str, DataFrame], batch: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Next snapshot of the rolling-stock tables after loading ``batch``.

    ``current`` and ``batch`` hold car_types, cars, cars_passports, trains,
    cars_in_trains. Without a column car_type_id in ``batch['cars']`` its cars
    get the default type; a null in it is kept and fails ``check_rolling_stock``.
    """
    car_types = upsert(current["car_types"], batch["car_types"], ["car_type"], ["car_type_name"])
    cars_batch = batch["cars"]
    if "car_type_id" not in cars_batch.columns:
        cars_batch = cars_batch.withColumn("car_type_id", F.lit(DEFAULT_CAR_TYPE).cast("short"))
    cars = upsert_keyed(current["cars"], cars_batch.withColumn("id", F.lit(None).cast("long")),
                        "car_number", ["car_type_id"])
    pass_batch = batch["cars_passports"].join(cars.select(F.col("id").alias("car_id"), "car_number"), "car_number") \
        .select("car_id", "date_entry").withColumn("id", F.lit(None).cast("long"))
    passports = upsert_keyed(current["cars_passports"], pass_batch, "car_id", ["date_entry"])
    trains = upsert_keyed(current["trains"], batch["trains"].withColumn("id", F.lit(None).cast("long")),
                          "train_number", ["departure_station", "departure_date", "arrival_station", "arrival_date"])
    coup = (batch["cars_in_trains"]
            .join(trains.select(F.col("id").alias("train_id"), "train_number"), "train_number")
            .join(cars.select(F.col("id").alias("car_id"), "car_number"), "car_number")
            .select(F.concat_ws("/", "train_id", "car_id").alias("pair"), "train_id", "car_id",
                    "attach_date", "detach_date", "shipment_id"))
    cur_c = current["cars_in_trains"].withColumn("pair", F.concat_ws("/", "train_id", "car_id"))
    couplings = upsert_keyed(cur_c, coup.withColumn("id", F.lit(None).cast("long")).select(cur_c.columns),
                             "pair", ["attach_date", "detach_date", "shipment_id"]).drop("pair")
    return {"car_types": car_types, "cars": cars, "cars_passports": passports, "trains": trains,
            "cars_in_trains": couplings}


def check_rolling_stock(t: dict[str, DataFrame], stations: DataFrame, shipments: DataFrame) -> None:
    require_unique(t["car_types"], ["car_type"], "car_types")
    require_unique(t["cars"], ["id"], "cars")
    require_unique(t["cars"], ["car_number"], "cars")
    require_unique(t["cars_passports"], ["car_id"], "cars_passports")
    require_unique(t["trains"], ["train_number"], "trains")
    require_unique(t["cars_in_trains"], ["train_id", "car_id"], "cars_in_trains")
    require_rules(t["cars_in_trains"], ["id"], {"detach_after_attach": F.col("detach_date") > F.col("attach_date"),
                                                "attach_given": F.col("attach_date").isNotNull()},
                  "cars_in_trains")
    require_rules(t["cars"], ["id"], {"car_type_given": F.col("car_type_id").isNotNull()}, "cars")
    require_foreign_key(t["cars"], t["car_types"], ["car_type_id"], ["car_type"], "cars")
    require_foreign_key(t["cars_passports"], t["cars"], ["car_id"], ["id"], "cars_passports")
    require_foreign_key(t["trains"], stations, ["departure_station"], ["id"], "trains")
    require_foreign_key(t["trains"], stations, ["arrival_station"], ["id"], "trains")
    require_foreign_key(t["cars_in_trains"], t["trains"], ["train_id"], ["id"], "cars_in_trains")
    require_foreign_key(t["cars_in_trains"], t["cars"], ["car_id"], ["id"], "cars_in_trains")
    require_foreign_key(t["cars_in_trains"], shipments, ["shipment_id"], ["id"], "cars_in_trains")


def link_shipments(shipments: DataFrame, couplings: DataFrame) -> DataFrame:
    """Add ``cars_in_trains_id``: the coupling that carries each shipment (smallest id if several)."""
    link = couplings.where(F.col("shipment_id").isNotNull()).groupBy(F.col("shipment_id").alias("id")) \
        .agg(F.min("id").alias("cars_in_trains_id"))
    return shipments.join(link, "id", "left")


def retire_stations(stations: DataFrame, routes: DataFrame, station_ids: DataFrame, mode: str = "cascade"):
    """(stations, routes, blockers) after deleting the stations in ``station_ids``."""
    marked = stations.join(station_ids.select("id").distinct().withColumn("_gone", F.lit(True)), "id", "left")
    cond = F.coalesce(F.col("_gone"), F.lit(False))
    if mode == "cascade":
        kept, children = delete_cascade(marked, {"routes": (routes, "station_id")}, "id", cond)
        return kept.drop("_gone"), children["routes"], None
    if mode == "restrict":
        kept, blockers = delete_restrict(marked, {"routes": (routes, "station_id")}, "id", cond)
        return kept.drop("_gone"), routes, blockers
    raise ValueError("mode must be 'cascade' or 'restrict'")


# --------------------------------------------------------------------------- cars and couplings


def delivered_cars(couplings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(cars, rejected deliveries): every car with the type and entry date of its latest accepted delivery."""
    filled = fill_omitted(couplings, {"car_type": str(DEFAULT_CAR_TYPE)})
    reason = (F.when(F.col("car_type").isNull(), F.lit("car type is null"))
              .when(~F.col("car_type").isin(*map(str, CAR_TYPES)), F.lit("unknown car type")))
    checked = filled.withColumn("reason", reason)
    latest = F.max(F.struct("attach_date", "id", "car_type", "date_entry"))
    cars = (checked.where("reason is null").groupBy("car_number").agg(latest.alias("last"))
            .select("car_number", F.col("last.car_type").cast("short").alias("car_type_id"), "last.date_entry"))
    return cars, checked.where("reason is not null").select("id", "car_number", "car_type", "reason")


def car_type_table(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(list(CAR_TYPES.items()), TABLES["car_types"])


def stored_tables(spark: SparkSession, root: str, names: list[str]) -> dict[str, DataFrame]:
    """The latest committed tables, or empty ones before the first commit."""
    version = latest_version(spark, root)
    return {n: spark.createDataFrame([], TABLES[n]) if version is None else read_committed(spark, root, n, version)
            for n in names}


def register_cars(spark: SparkSession, couplings: DataFrame, root: str) -> DataFrame:
    """Update the stored car types, cars and passports from deliveries; return the delivered cars.

    Known car numbers keep their ids. Rejected deliveries are stored with the reason.
    """
    current = stored_tables(spark, root, ["car_types", "cars", "cars_passports"])
    delivered, rejected = delivered_cars(couplings)
    types = upsert(current["car_types"], car_type_table(spark), ["car_type"])
    cars = upsert_keyed(current["cars"], delivered.select(
        F.lit(None).cast("long").alias("id"), "car_number", "car_type_id"), "car_number", ["car_type_id"])
    cars = cars.checkpoint()
    passports = upsert_keyed(current["cars_passports"], delivered.join(
        cars.select("car_number", F.col("id").alias("car_id")), "car_number").select(
        F.lit(None).cast("long").alias("id"), "car_id", "date_entry"), "car_id", ["date_entry"])
    version = commit(spark, root, {"car_types": types, "cars": cars, "cars_passports": passports,
                                   "rejected_deliveries": rejected})
    stored = {n: read_committed(spark, root, n, version) for n in current}
    require_unique(stored["cars"], ["car_number"], "cars")
    return (stored["cars"].join(delivered.select("car_number"), "car_number", "left_semi")
            .join(stored["car_types"], F.col("car_type_id") == F.col("car_type"))
            .join(stored["cars_passports"].select("car_id", "date_entry"), F.col("id") == F.col("car_id"))
            .select("car_number", "car_type", "car_type_name", "date_entry"))


def coupling_conflicts(couplings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(conflicts, invalid couplings): pairs of couplings that hold one car at the same time.

    A pair shares a moment exactly if one coupling lasts when the other begins,
    so each pair is found once, at its later beginning.
    """
    invalid = couplings.where("detach_date <= attach_date")
    valid = couplings.where("detach_date is null or detach_date > attach_date")
    columns = {"id": "id", "train_number": "train", "attach_date": "attached", "detach_date": "detached"}
    later, earlier = (valid.select("car_number", *[F.col(c).alias(f"{side}_{n}") for c, n in columns.items()])
                      for side in ("later", "earlier"))
    pairs = join_covering(later, earlier, ["car_number"], "later_attached", "earlier_attached", "earlier_detached").where(
        "struct(earlier_attached, earlier_id) < struct(later_attached, later_id)")
    first = F.col("earlier_id") < F.col("later_id")
    return pairs.select(
        F.least("earlier_id", "later_id").alias("coupling_1"), F.greatest("earlier_id", "later_id").alias("coupling_2"),
        "car_number", F.when(first, F.col("earlier_train")).otherwise(F.col("later_train")).alias("train_1"),
        F.when(first, F.col("later_train")).otherwise(F.col("earlier_train")).alias("train_2"),
        F.col("later_attached").alias("overlap_start"),
        F.least("earlier_detached", "later_detached").alias("overlap_end")), invalid


def shipment_tracking(shipments: DataFrame, couplings: DataFrame) -> DataFrame:
    """First and last station, stops, days under way and number of cars of every shipment.

    Stops are put in order by arrival, then id, then station name. An unknown
    station stays unknown; no other stop stands in for it.
    """
    order = ["date_arrival", "id", "station_name"]
    stop = lambda s: F.struct(*(s[c].alias(c) for c in order), s.alias("whole"))
    cars = (couplings.where("shipment_id is not null").groupBy("shipment_id")
            .agg(F.count_distinct("car_number").alias("cars")))
    placed = shipments.select(
        F.col("id").alias("shipment_id"), F.col("sender_name").alias("sender"), F.col("receiver_name").alias("receiver"),
        F.sort_array(F.transform(F.array_distinct("stops"), stop)).alias("stops"))
    first, last = F.get("stops", F.lit(0)), F.get("stops", F.size("stops") - 1)
    return placed.join(cars, "shipment_id", "left").select(
        "shipment_id", "sender", "receiver", first["station_name"].alias("first_station"),
        last["station_name"].alias("last_station"), F.coalesce(F.size("stops"), F.lit(0)).cast("long").alias("stops"),
        F.datediff(last["date_arrival"], first["date_arrival"]).alias("days_under_way"),
        F.coalesce("cars", F.lit(0)).cast("long").alias("cars"))


def car_utilisation(couplings: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Hours that each car was coupled in each month up to ``as_of``, idle months included.

    Couplings are cut at the borders of months first. So a busy car is spread out,
    and time that several couplings cover is found within one month at a time.
    """
    now = F.lit(as_of).cast("timestamp_ntz")
    month_of = lambda time: F.trunc(F.to_date(time), "month")
    next_month = F.add_months("month", 1)
    micros = lambda begin, end: F.timestamp_diff("MICROSECOND", begin, end)
    last_month = month_of(F.lit(as_of - dt.timedelta(microseconds=1)).cast("timestamp_ntz"))
    lasting = (couplings.select("car_number", F.col("attach_date").alias("begin"),
                                F.least(F.coalesce("detach_date", now), now).alias("end")).where("begin < end"))
    parts = (lasting.withColumn("month", F.explode(F.sequence(month_of("begin"), month_of("end"), F.expr("interval 1 month"))))
             .select("car_number", "month", F.greatest("begin", F.col("month").cast("timestamp_ntz")).alias("begin"),
                     F.least("end", next_month.cast("timestamp_ntz")).alias("end"))
             .where("begin < end").groupBy("car_number", "month", "begin").agg(F.max("end").alias("end")))
    earlier = Window.partitionBy("car_number", "month").orderBy("begin").rowsBetween(Window.unboundedPreceding, -1)
    covered = (parts.withColumn("from", F.greatest("begin", F.max("end").over(earlier)))
               .groupBy("car_number", "month").agg(F.sum(F.greatest(F.lit(0), micros(F.col("from"), F.col("end")))).alias("micros")))
    months = (lasting.groupBy("car_number").agg(month_of(F.min("begin")).alias("first"))
              .select("car_number", F.explode(F.sequence("first", last_month, F.expr("interval 1 month"))).alias("month")))
    hours = F.coalesce("micros", F.lit(0)) / F.lit(3.6e9)
    return months.join(covered, ["car_number", "month"], "left").select(
        "car_number", "month", hours.alias("hours_coupled"), (hours / (F.datediff(next_month, "month") * 24)).alias("share"))


# --------------------------------------------------------------------------- jobs


def register_cars_job(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    return register_cars(spark, Tables(spark, tables_dir).rail_couplings,
                         out_root or job_folder(spark, "rail/cars", tables_dir))


def coupling_conflicts_job(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Store the conflicts and the invalid couplings; return the conflicts."""
    root = out_root or job_folder(spark, "rail/coupling_conflicts", tables_dir)
    conflicts, invalid = coupling_conflicts(Tables(spark, tables_dir).rail_couplings)
    version = commit(spark, root, {"conflicts": conflicts, "invalid_couplings": invalid})
    return read_committed(spark, root, "conflicts", version)


def reached_stations(shipments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(stations, routes) from the stops of all shipments; repeated stops count once."""
    stops = shipments.select(F.col("id").alias("shipment_id"), F.explode("stops").alias("s")).select(
        "s.id", "shipment_id", "s.station_id", "s.station_code", "s.station_name", "s.station_rw", "s.date_arrival").distinct()
    stations = stops.where("station_id is not null").groupBy(F.col("station_id").alias("id")).agg(
        F.max("station_code").alias("station_code"), F.max("station_name").alias("station_name"),
        F.max("station_rw").alias("station_rw"))
    return stations, stops.select("id", "shipment_id", "station_id", "date_arrival")


def retire_stations_job(spark: SparkSession, tables_dir: str, railway: str | None = None, mode: str = "cascade",
                        out_root: str | None = None) -> DataFrame:
    """Retire all stations of a railway (the first by name if none is given); return the others with their stops."""
    root = out_root or job_folder(spark, f"rail/retired_{mode}", tables_dir)
    stations, routes = reached_stations(Tables(spark, tables_dir).rail_shipments)
    chosen = stations.agg(F.min("station_rw")).first()[0] if railway is None else railway
    stations, routes, blockers = retire_stations(
        stations, routes, stations.where(F.col("station_rw") == F.lit(chosen)).select("id"), mode)
    tables = {"stations": stations, "routes": routes} | ({} if blockers is None else {"blockers": blockers})
    version = commit(spark, root, tables)
    counts = read_committed(spark, root, "routes", version).groupBy(F.col("station_id").alias("id")).agg(
        F.count("*").alias("routes"))
    return (read_committed(spark, root, "stations", version).join(counts, "id", "left")
            .select("id", "station_name", "station_rw", F.coalesce("routes", F.lit(0)).alias("routes")))


def load_rolling_stock_job(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Load trains, cars and valid couplings into the stored tables; return shipments with their coupling.

    Where rows of one train differ, a null yields to a value and the largest value counts.
    """
    root = out_root or job_folder(spark, "rail/rolling_stock", tables_dir)
    t = Tables(spark, tables_dir)
    delivered, _ = delivered_cars(t.rail_couplings)
    couplings = (t.rail_couplings.where("detach_date is null or detach_date > attach_date")
                 .join(delivered.select("car_number"), "car_number", "left_semi"))
    of_train = ["departure_station", "departure_date", "arrival_station", "arrival_date"]
    batch = {
        "car_types": car_type_table(spark), "cars": delivered.select("car_number", "car_type_id"),
        "cars_passports": delivered.select("car_number", "date_entry"),
        "trains": couplings.groupBy("train_number").agg(*[F.max(c).alias(c) for c in of_train]),
        "cars_in_trains": latest_by(couplings.select("train_number", "car_number", "attach_date", "id", "detach_date",
                                                     "shipment_id"), ["train_number", "car_number"], ["attach_date", "id"]),
    }
    loaded = {n: df.checkpoint() for n, df in
              load_rolling_stock(stored_tables(spark, root, list(TABLES)), batch).items()}
    check_rolling_stock(loaded, reached_stations(t.rail_shipments)[0], t.rail_shipments)
    version = commit(spark, root, loaded)
    return link_shipments(t.rail_shipments.select("id", "datetime", "freight"),
                          read_committed(spark, root, "cars_in_trains", version))


def shipment_tracking_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return shipment_tracking(t.rail_shipments, t.rail_couplings)


def car_utilisation_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = dt.datetime(2025, 1, 1)) -> DataFrame:
    return car_utilisation(Tables(spark, tables_dir).rail_couplings, as_of)


# --------------------------------------------------------------------------- DuckDB SQL of each result

REGISTER_CARS_SQL = """
WITH a AS (SELECT *, CASE car_type WHEN 'DEFAULT' THEN '1' ELSE car_type END AS t FROM rail_couplings),
r AS (SELECT *, row_number() OVER (PARTITION BY car_number ORDER BY attach_date DESC, id DESC) AS place
      FROM a WHERE t IN ('1', '2', '3', '4', '5'))
SELECT car_number, CAST(t AS SMALLINT) AS car_type,
       CASE t WHEN '1' THEN 'вагон' WHEN '2' THEN 'локомотив' WHEN '3' THEN 'полувагон' WHEN '4' THEN 'рефрижератор'
              ELSE 'технический' END AS car_type_name, date_entry
FROM r WHERE place = 1"""

COUPLING_CONFLICTS_SQL = """
WITH v AS (SELECT *, coalesce(detach_date, TIMESTAMP '9999-01-01') AS until FROM rail_couplings
           WHERE detach_date IS NULL OR detach_date > attach_date)
SELECT a.id AS coupling_1, b.id AS coupling_2, a.car_number, a.train_number AS train_1, b.train_number AS train_2,
       greatest(a.attach_date, b.attach_date) AS overlap_start, least(a.detach_date, b.detach_date) AS overlap_end
FROM v a JOIN v b ON a.car_number = b.car_number AND a.id < b.id AND a.attach_date < b.until AND b.attach_date < a.until"""

SHIPMENT_TRACKING_SQL = """
WITH s AS (SELECT DISTINCT id AS shipment_id, unnest(stops) AS stop FROM rail_shipments),
o AS (SELECT shipment_id, list(stop ORDER BY stop.date_arrival NULLS FIRST, stop.id NULLS FIRST, stop.station_name NULLS FIRST) AS l
      FROM s GROUP BY 1),
c AS (SELECT shipment_id, count(DISTINCT car_number) AS cars FROM rail_couplings GROUP BY 1)
SELECT r.id AS shipment_id, r.sender_name AS sender, r.receiver_name AS receiver, l[1].station_name AS first_station,
       l[-1].station_name AS last_station, coalesce(len(l), 0) AS stops,
       CAST(l[-1].date_arrival - l[1].date_arrival AS INTEGER) AS days_under_way, coalesce(c.cars, 0) AS cars
FROM rail_shipments r LEFT JOIN o ON o.shipment_id = r.id LEFT JOIN c ON c.shipment_id = r.id"""

# Time is covered from each moment at which a coupling begins or ends to the next one while more have begun than ended.
CAR_UTILISATION_SQL = """
WITH v AS (SELECT car_number, attach_date AS b, least(coalesce(detach_date, TIMESTAMP '2025-01-01'), TIMESTAMP '2025-01-01') AS e
           FROM rail_couplings),
w AS (SELECT * FROM v WHERE b < e),
m AS (SELECT car_number, unnest(generate_series(date_trunc('month', min(b)), TIMESTAMP '2024-12-01', INTERVAL 1 MONTH)) AS month
      FROM w GROUP BY 1),
steps AS (SELECT car_number, b AS moment, 1 AS n FROM w UNION ALL SELECT car_number, e, -1 FROM w
          UNION ALL SELECT car_number, month, 0 FROM m),
moments AS (SELECT car_number, moment, sum(n) AS n FROM steps GROUP BY 1, 2),
runs AS (SELECT car_number, moment, sum(n) OVER o AS coupled, lead(moment) OVER o AS until FROM moments
         WINDOW o AS (PARTITION BY car_number ORDER BY moment)),
h AS (SELECT car_number, date_trunc('month', moment) AS month, sum(epoch_us(until) - epoch_us(moment)) / 3.6e9 AS hours
      FROM runs WHERE coupled > 0 AND until IS NOT NULL GROUP BY 1, 2)
SELECT m.car_number, CAST(m.month AS DATE) AS month, coalesce(h.hours, 0.0) AS hours_coupled,
       coalesce(h.hours, 0.0) / (24 * date_diff('day', m.month, m.month + INTERVAL 1 MONTH)) AS share
FROM m LEFT JOIN h ON h.car_number = m.car_number AND h.month = m.month"""
