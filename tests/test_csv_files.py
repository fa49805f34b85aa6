"""CSV files with missing values, quoted text and bad lines."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from quarry.operators.quality import ConstraintViolation
from quarry.plans import cars
from quarry.sources.csv_files import read_csv, write_csv
from quarry.sources.tables import SCHEMAS, read_table

HEADER = ",".join(SCHEMAS["car_sales_raw"].names)
LINE = '7,"BMW X5, red",9.5,12.000000000001,2020-02-29,"Ann",null,5,"null"'


def load(spark, folder, *lines: str, header: str = HEADER):
    folder.mkdir()
    (folder / "sales.csv").write_bytes("\n".join([header, *lines, ""]).encode())
    return cars.load_csv(spark, str(folder), f"{folder}-table")


def test_texts_come_back_unchanged(spark, tmp_path):
    texts = ['a "b", c\n\nd,"', "null", None, "", " x\r", '"', '\n"\n', ",,", "é\r\n", "\n\n\n"]
    df = spark.createDataFrame(list(enumerate(texts * 20)), "id int, text string")
    write_csv(df.repartition(3), f"{tmp_path}/texts")
    # Blocks of a few bytes, so that records cross their borders.
    limits = {"spark.sql.files.maxPartitionBytes": "32", "spark.sql.files.openCostInBytes": "1"}
    before = {name: spark.conf.get(name) for name in limits}
    try:
        for name, value in limits.items():
            spark.conf.set(name, value)
        assert sorted(read_csv(spark, f"{tmp_path}/texts", df.schema).collect()) == sorted(df.collect())
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


@pytest.mark.parametrize("where", ["small", "odd"])
def test_sales_export_round_trip(spark, request, tmp_path, where):
    raw = read_table(spark, request.getfixturevalue(where), "car_sales_raw")
    write_csv(raw, f"{tmp_path}/export")
    loaded = cars.load_csv(spark, f"{tmp_path}/export", f"{tmp_path}/table")
    assert loaded.schema == raw.schema and loaded.count() == raw.count()
    assert raw.exceptAll(loaded).isEmpty()


def test_text_is_not_read_again_for_the_rows(spark, tmp_path):
    (tmp_path / "sales.csv").write_text(f"{HEADER}\n{LINE}\n")
    rows = read_csv(spark, f"{tmp_path}/sales.csv", SCHEMAS["car_sales_raw"])
    assert rows.inputFiles() and not [f for f in rows.inputFiles() if f.endswith("sales.csv")]


def test_only_an_unquoted_null_is_missing(spark, tmp_path):
    row = load(spark, tmp_path / "sales", LINE + "\r").first()
    assert tuple(row) == (7, "BMW X5, red", Decimal("9.5"), Decimal("12.000000000001"), dt.date(2020, 2, 29), "Ann",
                          None, 5, "null")


@pytest.mark.parametrize("bad", [
    LINE + ",1", LINE.rsplit(",", 1)[0], LINE.replace("9.5", "9.55"), LINE.replace("9.5", "abc"), LINE.replace("9.5", ""),
    LINE.replace("2020-02-29", "2021-02-29"), LINE.replace("2020-02-29", "2020"), LINE.replace(",5,", ",70000,"),
    LINE.replace('"Ann"', '"An"n"'), ""])
def test_a_bad_line_fails_the_load_and_keeps_the_table(spark, tmp_path, bad):
    root = f"{tmp_path}/table"
    (tmp_path / "good.csv").write_text(f"{HEADER}\n{LINE}\n")
    (tmp_path / "bad.csv").write_text(f"{HEADER}\n{LINE}\n{bad}\n{LINE}\n")
    before = cars.load_csv(spark, f"{tmp_path}/good.csv", root).collect()
    with pytest.raises(ConstraintViolation):
        cars.load_csv(spark, f"{tmp_path}/bad.csv", root)
    assert cars.read_committed(spark, root, "car_sales_raw").collect() == before


def test_a_wrong_header_fails(spark, tmp_path):
    with pytest.raises(ConstraintViolation):
        load(spark, tmp_path / "sales", LINE, header=HEADER.replace("phone", "fax"))
