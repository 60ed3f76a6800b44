"""Readers and writers: CSV loading by name, zone CSV headers, stored tables, report export."""

import os
import tempfile

from pyspark.sql import functions as F

from tidewater.sources.sinks import export_csv, replace_table
from tidewater.sources.tables import TOUCH_SCHEMA, ZONE_SCHEMA, load_csv_table, read_zones, scan_csv


def test_load_csv_table_trims_padding_and_is_queryable(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "users_utm.csv")
    with open(path, "w", encoding="utf-8") as f:
        # Made-up touch rows in the padded export layout.
        f.write("utm_date, user_id, utm_source\n7/1/2020 10:00:00, 1, Facebook\n8/1/2020 11:00:00, 2, Google\n")
    df = load_csv_table(spark, path, "users_utm_loaded", TOUCH_SCHEMA)
    assert [tuple(r) for r in df.orderBy("user_id").collect()] == [
        ("7/1/2020 10:00:00", 1, "Facebook"), ("8/1/2020 11:00:00", 2, "Google")]
    assert spark.sql("SELECT count(*) AS n FROM users_utm_loaded").first().n == 2


def test_zone_csv_read_by_header(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "zones.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write('"LocationID","Borough","Zone","service_zone"\n"1","EWR","Newark Airport","EWR"\n'
                '"264","Unknown","NV","N/A"\n')
    rows = read_zones(spark, path).orderBy("location_id").collect()
    assert read_zones(spark, path).schema == ZONE_SCHEMA
    assert [tuple(r) for r in rows] == [(1, "EWR", "Newark Airport", "EWR"), (264, "Unknown", "NV", "N/A")]


def test_replace_table_and_export_round_trip(spark):
    out = tempfile.mkdtemp(prefix="tables-")
    df = spark.range(5).select(F.col("id").cast("int").alias("location_id"),
                               F.lit("B").alias("borough"), F.lit("Z").alias("zone"), F.lit("S").alias("service_zone"))
    assert replace_table(df, os.path.join(out, "zones")).count() == 5
    again = replace_table(df.where("location_id < 3"), os.path.join(out, "zones"))
    assert again.count() == 3  # the stored table was replaced, not appended to
    export_csv(again, os.path.join(out, "zones_csv"), single_file=True)
    back = scan_csv(spark, os.path.join(out, "zones_csv"), ZONE_SCHEMA)
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in again.collect())


def test_replace_table_registers_a_name_again_and_again(spark):
    out = tempfile.mkdtemp(prefix="tables-")
    df = spark.range(4).withColumnRenamed("id", "n")
    replace_table(df, os.path.join(out, "t1"), name="tidewater_numbers")
    again = replace_table(df.where("n > 1"), os.path.join(out, "t2"), name="tidewater_numbers")
    assert again.count() == 2
    assert spark.sql("SELECT count(*) AS c FROM tidewater_numbers").first().c == 2
    # The first table's files stay where they were: unregistering never deletes data.
    assert spark.read.parquet(os.path.join(out, "t1")).count() == 4
