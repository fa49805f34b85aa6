from __future__ import annotations

import datetime as dt
import random

import pytest

from quarry.operators.quality import ConstraintViolation
from quarry.plans import rail
from tests.conftest import assert_same

CASES = [(rail.register_cars_job, rail.REGISTER_CARS_SQL), (rail.coupling_conflicts_job, rail.COUPLING_CONFLICTS_SQL)]
COUPLING = ("id long, car_number long, train_number string, car_type string, date_entry date, "
            "attach_date timestamp_ntz, detach_date timestamp_ntz")


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("where", ["small", "odd"])
def test_matches_sql(spark, request, tmp_path, job, sql, where):
    tables = request.getfixturevalue(where)
    assert_same(job(spark, tables, f"{tmp_path}/out"), tables, sql)


def day(n: int) -> dt.datetime:
    return dt.datetime(2023, 1, 1) + dt.timedelta(days=n)


def test_registered_cars(spark, tmp_path):
    def register(*rows):
        deliveries = spark.createDataFrame([(i, car, "t", kind, entry, day(at), None) for i, car, kind, entry, at in rows], COUPLING)
        found = rail.register_cars(spark, deliveries, str(tmp_path))
        return sorted((r.car_number, r.car_type, r.date_entry) for r in found.collect())

    entry = dt.date(2020, 5, 5)
    first = [(1, 10, "3", entry, 1), (2, 10, "DEFAULT", None, 2), (3, 11, None, entry, 1), (4, 12, "default", None, 1),
             (5, 13, "5", None, 4), (6, 13, "4", entry, 4)]
    assert register(*first) == register(*first) == [(10, 1, None), (13, 4, entry)]
    ids = {r.car_number: r.id for r in rail.read_committed(spark, str(tmp_path), "cars").collect()}
    reasons = {r.id: r.reason for r in rail.read_committed(spark, str(tmp_path), "rejected_deliveries").collect()}
    assert reasons == {3: "car type is null", 4: "unknown car type"}
    assert register((7, 9, "2", None, 1), (8, 13, "2", None, 9)) == [(9, 2, None), (13, 2, None)]
    later = {r.car_number: (r.id, r.car_type_id) for r in rail.read_committed(spark, str(tmp_path), "cars").collect()}
    assert later[10] == (ids[10], 1) and later[13] == (ids[13], 2) and len({i for i, _ in later.values()}) == 3


def test_conflicts_equal_comparing_all_pairs(spark):
    rng = random.Random(4)
    rows = []
    for i in range(300):
        begin = rng.randrange(700)
        end = None if rng.random() < 0.05 else day(begin + rng.choice([0, 1, 5, 40, 400]))
        rows.append((i, i % 7, f"t{i % 5}", "1", None, day(begin), end))
    rows += [(400, 99, "a", "1", None, day(1), day(2)), (401, 99, "b", "1", None, day(2), day(3))]
    conflicts, invalid = rail.coupling_conflicts(spark.createDataFrame(rows, COUPLING))
    ends = {r[0]: r[6] or dt.datetime.max for r in rows}
    want = set()
    for a in rows:
        for b in rows:
            if a[0] < b[0] and a[1] == b[1] and max(a[5], b[5]) < min(ends[a[0]], ends[b[0]]) \
                    and ends[a[0]] > a[5] and ends[b[0]] > b[5]:
                end = min(ends[a[0]], ends[b[0]])
                want.add((a[0], b[0], a[1], a[2], b[2], max(a[5], b[5]), None if end == dt.datetime.max else end))
    got = [tuple(r) for r in conflicts.collect()]
    assert set(got) == want and len(got) == len(want)
    assert {r.id for r in invalid.collect()} == {r[0] for r in rows if ends[r[0]] <= r[5]}


def test_jobs_on_stored_tables(spark, small, tmp_path):
    shipments = rail.Tables(spark, small).rail_shipments.count()
    for _ in range(2):
        linked = rail.load_rolling_stock_job(spark, small, f"{tmp_path}/stock")
        assert linked.count() == shipments and linked.where("cars_in_trains_id is not null").count() > 0
    first, second = (sorted(map(tuple, rail.read_committed(spark, f"{tmp_path}/stock", "cars", v).collect())) for v in (1, 2))
    assert first == second
    left = rail.retire_stations_job(spark, small, out_root=f"{tmp_path}/cascade").collect()
    kept = rail.retire_stations_job(spark, small, mode="restrict", out_root=f"{tmp_path}/restrict").collect()
    assert len(left) < len(kept) and min(r.station_rw for r in kept if r.station_rw) not in {r.station_rw for r in left}


def test_cascade_then_restrict(spark):
    # Made-up network: a hub that four shipments pass, two ends, and an unused siding.
    stations = spark.createDataFrame([(70, "hub"), (71, "north end"), (72, "siding"), (73, "south end")],
                                     "id int, station_name string")
    day = dt.date(2024, 2, 3)
    stops = [(shipment, station) for shipment in (901, 902, 903, 904) for station in (70, 71 if shipment % 2 else 73)]
    routes = spark.createDataFrame([(i, *stop, day) for i, stop in enumerate(stops)],
                                   "id int, shipment_id int, station_id int, date_arrival date")

    def ids(*x):
        return spark.createDataFrame([(i,) for i in x], "id int")

    stations, routes, _ = rail.retire_stations(stations, routes, ids(71), "cascade")
    assert {r.station_id for r in routes.collect()} == {70, 73} and routes.count() == 6
    same, _, blockers = rail.retire_stations(stations, routes, ids(70), "restrict")
    assert [r.parent_key for r in blockers.collect()] == [70] and same.count() == 3
    fewer, _, blockers = rail.retire_stations(stations, routes, ids(72), "restrict")
    assert blockers.isEmpty() and {r.id for r in fewer.collect()} == {70, 73}


def test_rolling_stock_upsert_keeps_ids_and_defaults(spark):
    empty = {
        "car_types": spark.createDataFrame([], "car_type short, car_type_name string"),
        "cars": spark.createDataFrame([], "id long, car_number int, car_type_id short"),
        "cars_passports": spark.createDataFrame([], "id long, car_id long, date_entry date"),
        "trains": spark.createDataFrame([], "id long, train_number string, departure_station int, "
                                            "departure_date timestamp_ntz, arrival_station int, "
                                            "arrival_date timestamp_ntz"),
        "cars_in_trains": spark.createDataFrame([], "id long, train_id long, car_id long, attach_date timestamp_ntz,"
                                                    " detach_date timestamp_ntz, shipment_id int"),
    }
    begin = dt.datetime(2024, 11, 4, 6, 45)
    batch = {
        "car_types": spark.createDataFrame([(1, "wagon"), (2, "engine")], "car_type short, car_type_name string"),
        "cars": spark.createDataFrame([(111,), (222,)], "car_number int"),
        "cars_passports": spark.createDataFrame([(111, None)], "car_number int, date_entry date"),
        "trains": spark.createDataFrame([("K-9", 73, begin, 70, begin + dt.timedelta(hours=31))],
                                        "train_number string, departure_station int, departure_date timestamp_ntz, "
                                        "arrival_station int, arrival_date timestamp_ntz"),
        "cars_in_trains": spark.createDataFrame(
            [("K-9", 222, begin - dt.timedelta(hours=3), begin + dt.timedelta(hours=40), 901)],
            "train_number string, car_number int, attach_date timestamp_ntz, detach_date timestamp_ntz, shipment_id int"),
    }
    first = rail.load_rolling_stock(empty, batch)
    cars = sorted(tuple(r) for r in first["cars"].collect())
    assert cars == [(1, 111, 1), (2, 222, 1)]
    second = rail.load_rolling_stock({k: v.cache() for k, v in first.items()}, batch)
    assert sorted(tuple(r) for r in second["cars"].collect()) == cars
    assert second["cars_in_trains"].count() == 1

    # A type that is null on purpose doesn't become the default.
    batch["cars"] = spark.createDataFrame([(111, None), (222, 2)], "car_number int, car_type_id short")
    stations = spark.createDataFrame([(70,), (73,)], "id int")
    shipments = spark.createDataFrame([(901,)], "id int")
    rail.check_rolling_stock(second, stations, shipments)
    with pytest.raises(ConstraintViolation, match="rule broken"):
        rail.check_rolling_stock(rail.load_rolling_stock(second, batch), stations, shipments)


REPORTS = [(rail.shipment_tracking_job, rail.SHIPMENT_TRACKING_SQL), (rail.car_utilisation_job, rail.CAR_UTILISATION_SQL)]


@pytest.mark.parametrize("job,sql", REPORTS, ids=[c[0].__name__ for c in REPORTS])
@pytest.mark.parametrize("where", ["small", "odd"])
def test_reports_match_sql(spark, request, job, sql, where):
    tables = request.getfixturevalue(where)
    assert_same(job(spark, tables), tables, sql)


def test_hours_covered_twice_count_once(spark):
    march = lambda n: dt.datetime(2024, 3, n)
    couplings = spark.createDataFrame([
        (1, 7, "t", None, None, march(1), march(5)), (2, 7, "t", None, None, march(3), march(8)),
        (3, 7, "t", None, None, march(9), march(9)), (4, 7, "t", None, None, dt.datetime(2024, 5, 31), None),
        (5, 8, "t", None, None, dt.datetime(2025, 1, 1), None)], COUPLING)
    got = sorted((r.car_number, r.month.month, r.hours_coupled) for r in rail.car_utilisation(couplings, dt.datetime(2024, 6, 2)).collect())
    assert got == [(7, 3, 168.0), (7, 4, 0.0), (7, 5, 24.0), (7, 6, 24.0)]
