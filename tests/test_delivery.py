"""CSV deliveries: values survive unchanged, and lines that do not fit are set aside."""

import os
from decimal import Decimal

import pytest

from tidewater.sources import tables
from tidewater.sources.delivery import deliver_csv, load_delivery

# Made-up values with everything that CSV files tend to lose.
ODD = [None, "", " ", "  padded  ", 'say "hi"', '"', '""', "a,b", "back\\slash", '\\"', "two\nlines", "win\r\nlines", "tab\t", "#x", "é 東京",
       "null", "\n", "'"]


def test_odd_texts_survive(spark, tmp_path):
    rows = [(t, i, u) for i, t in enumerate(ODD) for u in (ODD[-1 - i], t)] + [(None, None, None), (" ", 5, None), (" ", 5, None)]
    for _ in range(2):  # loading again replaces the table
        deliver_csv(spark.createDataFrame(rows, tables.TOUCH_SCHEMA).repartition(3), str(tmp_path / "csv"))
        loaded = load_delivery(spark, str(tmp_path / "csv"), "odd_touches", tables.TOUCH_SCHEMA, str(tmp_path / "out"))
    assert loaded.schema == tables.TOUCH_SCHEMA
    assert sorted(map(tuple, spark.sql("SELECT * FROM odd_touches").collect()), key=repr) == sorted(rows, key=repr)


def test_lines_that_do_not_fit_are_set_aside(spark, tmp_path):
    (tmp_path / "p.csv").write_text('purchase_id,purchase_date,user_id,billing_amount\n1, 7/1/2020,5,10.50\nx,8/1/2020,6,1.00\n2,,7,\n')
    loaded = load_delivery(spark, str(tmp_path / "p.csv"), "loaded_purchases", tables.PURCHASE_SCHEMA, str(tmp_path / "out"))
    assert sorted(map(tuple, loaded.collect())) == [(1, " 7/1/2020", 5, Decimal("10.50")), (2, None, 7, None)]
    assert [r.raw_line.strip() for r in spark.read.parquet(str(tmp_path / "out/quarantine/loaded_purchases")).collect()] == ["x,8/1/2020,6,1.00"]


@pytest.mark.parametrize("name,schema", [("purchases", tables.PURCHASE_SCHEMA), ("users", tables.USER_SCHEMA), ("taxi_zones", tables.ZONE_SCHEMA)])
def test_other_tables_load_the_same_way(spark, small_dir, tmp_path, name, schema):
    table = tables.scan_parquet(spark, os.path.join(small_dir, f"{name}.parquet"), schema)
    deliver_csv(table, str(tmp_path / "csv"))
    loaded = load_delivery(spark, str(tmp_path / "csv"), f"loaded_{name}", schema, str(tmp_path / "out"))
    assert sorted(map(repr, loaded.collect())) == sorted(map(repr, table.collect()))
