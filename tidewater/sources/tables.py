"""Typed scans of the input tables.

Every reader applies an explicit schema, so a file whose columns drift is caught at read time
instead of changing types silently, and Parquet scans prune to the columns a plan uses and
receive its filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)

TRIP_SCHEMA = T.StructType([
    T.StructField("vendor_id", T.IntegerType()),
    T.StructField("pickup_ts", T.TimestampNTZType()),
    T.StructField("dropoff_ts", T.TimestampNTZType()),
    T.StructField("passenger_count", T.IntegerType()),
    T.StructField("trip_distance", T.DoubleType()),
    T.StructField("rate_code_id", T.IntegerType()),
    T.StructField("store_and_fwd_flag", T.StringType()),
    T.StructField("pu_location_id", T.IntegerType()),
    T.StructField("do_location_id", T.IntegerType()),
    T.StructField("payment_type", T.IntegerType()),
    T.StructField("fare_amount", MONEY),
    T.StructField("extra", MONEY),
    T.StructField("mta_tax", MONEY),
    T.StructField("tip_amount", MONEY),
    T.StructField("tolls_amount", MONEY),
    T.StructField("improvement_surcharge", MONEY),
    T.StructField("total_amount", MONEY),
])

ZONE_SCHEMA = T.StructType([
    T.StructField("location_id", T.IntegerType()),
    T.StructField("borough", T.StringType()),
    T.StructField("zone", T.StringType()),
    T.StructField("service_zone", T.StringType()),
])

# Raw touch log: visit time as exported text, user, marketing source.
TOUCH_SCHEMA = T.StructType([
    T.StructField("utm_date", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("utm_source", T.StringType()),
])

# Raw purchases: the date is day-first text, the amount in dollars.
PURCHASE_SCHEMA = T.StructType([
    T.StructField("purchase_id", T.LongType()),
    T.StructField("purchase_date", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("billing_amount", MONEY),
])

USER_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("registration_date", T.StringType()),
])

# One message of the keyed user topic, as a Kafka source or a dump of it delivers it.
USER_RECORD_SCHEMA = T.StructType([
    T.StructField("record_key", T.BinaryType()),
    T.StructField("record_value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("kafka_ts", T.TimestampNTZType()),
    T.StructField("ts_type", T.IntegerType()),
])

# Column names used by the zone CSV's header in the original export, mapped to ours.
ZONE_CSV_HEADER = {"locationid": "location_id", "borough": "borough", "zone": "zone",
                   "service_zone": "service_zone"}


def scan_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read Parquet, with the given schema when there is one."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def scan_csv(spark: SparkSession, path: str, schema: T.StructType, **options) -> DataFrame:
    """Read a quoted CSV file with a header row, typed by ``schema``.

    Padding after the separators is dropped and a byte-order mark is ignored, as exports
    from spreadsheets carry both.
    """
    opts = {"header": "true", "ignoreLeadingWhiteSpace": "true", "ignoreTrailingWhiteSpace": "true",
            "mode": "PERMISSIVE", "encoding": "UTF-8"}
    opts.update({k: str(v) for k, v in options.items()})
    return spark.read.options(**opts).schema(schema).csv(path)


def load_csv_table(spark: SparkSession, path: str, name: str, schema: T.StructType, **options) -> DataFrame:
    """Load a padded CSV export with an explicit schema and make it queryable as ``name``.

    The view lives in the session (``spark.table(name)``, ``spark.sql("... FROM name")``);
    padding is trimmed by the reader, so values do not carry the exporter's spaces.
    """
    df = scan_csv(spark, path, schema, **options)
    df.createOrReplaceTempView(name)
    return spark.table(name)


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    if path.lower().endswith(".csv"):
        return scan_csv(spark, path, schema)
    return scan_parquet(spark, path, schema)


def read_trips(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, TRIP_SCHEMA)


def read_zones(spark: SparkSession, path: str) -> DataFrame:
    """Zone dimension from Parquet, or from a CSV read by its header names.

    A CSV may use the original export's header (``LocationID, Borough, Zone, service_zone``);
    columns are matched by name, case-insensitively, and typed explicitly.
    """
    if not path.lower().endswith(".csv"):
        return scan_parquet(spark, path, ZONE_SCHEMA)
    raw = spark.read.options(header="true", ignoreLeadingWhiteSpace="true",
                             ignoreTrailingWhiteSpace="true", inferSchema="false").csv(path)
    by_name = {}
    for name in raw.columns:
        key = name.strip().lstrip("\ufeff").lower()
        key = ZONE_CSV_HEADER.get(key, key)
        by_name[key] = name
    missing = [f.name for f in ZONE_SCHEMA.fields if f.name not in by_name]
    if missing:
        raise ValueError(f"zone CSV lacks columns {missing}; header is {raw.columns}")
    return raw.select([raw[f"`{by_name[f.name]}`"].cast(f.dataType).alias(f.name)
                       for f in ZONE_SCHEMA.fields])


def read_touches(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, TOUCH_SCHEMA)


def read_purchases(spark: SparkSession, path: str) -> DataFrame:
    if path.lower().endswith(".csv"):
        # The original export labels the amount "Billing_amount ($)"; read by position.
        raw = scan_csv(spark, path, T.StructType([
            T.StructField("purchase_id", T.LongType()),
            T.StructField("purchase_date", T.StringType()),
            T.StructField("user_id", T.LongType()),
            T.StructField("billing_amount", MONEY)]), enforceSchema="true")
        return raw
    return scan_parquet(spark, path, PURCHASE_SCHEMA)


def read_users(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, USER_SCHEMA)


def read_user_records(spark: SparkSession, path: str) -> DataFrame:
    return scan_parquet(spark, path, USER_RECORD_SCHEMA)
