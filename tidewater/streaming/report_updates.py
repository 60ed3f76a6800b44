"""Keep the attribution report up to date as touches and purchases are delivered.

An update brings the rows of one or more load dates, in order. It works on the users who have new rows, and
on no others: their credits are computed as of each of their load dates and compared with the one before.
What has changed is added to the stored report. So an update costs as much as its users' own history, and
the report after any sequence of updates equals one built from all rows at once.

Stored under ``out_dir``: ``visits`` and ``buys`` (touches and purchases summed up per user and day),
``report`` (a keyed table) and ``changes``. Each update writes under its own number, so one that is repeated
replaces itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.plans.attribution import DEFAULT_SHARE, credits_of_days
from tidewater.streaming.tables import merge_keyed, read_keyed, write_batch

REPORT_KEYS = ["utm_source", "calendar_date"]
_FIGURES = {"billing": "decimal(38,12)", "n_credits": "long", "registrations": "long"}
_REPORT_SCHEMA = "utm_source string, calendar_date date, load_date date, billing decimal(38,12), n_credits long, registrations long"
# Stands for the state before an update; every load date is later.
_BEFORE = "0001-01-01"


def _latest():
    return [F.col("load_date").desc()]


def _loads(visits: DataFrame, buys: DataFrame) -> DataFrame:
    """The loads that can change a user's credits, and the state before them, as snapshots.

    A load does so if it brings a purchase, or a visit no later than ``last_paid``, the user's last purchase day known
    by then. Later visits earn and share nothing until a purchase follows them.
    """
    before = F.lit(_BEFORE).cast("date")
    rows = (buys.select("user_id", "load_date", "calendar_date", F.col("calendar_date").alias("paid_day"))
            .unionByName(visits.where(F.col("load_date") > before).select("user_id", "load_date", "calendar_date"), allowMissingColumns=True))
    user = Window.partitionBy("user_id")
    return (rows.withColumn("last_paid", F.max("paid_day").over(user.orderBy("load_date")))
            .where(F.col("calendar_date") <= F.col("last_paid"))
            .select("user_id", F.col("load_date").alias("snapshot"), "last_paid").distinct()
            .withColumn("newest", F.max("snapshot").over(user)).where(F.col("newest") > before).drop("newest"))


def _snapshots(rows: DataFrame, loads: DataFrame) -> DataFrame:
    """Each user's rows once per snapshot that includes them; ``user_id`` becomes (user, snapshot)."""
    return (rows.join(loads, "user_id")
            .where((F.col("load_date") <= F.col("snapshot")) & (F.col("calendar_date") <= F.col("last_paid")))
            .withColumn("user_id", F.struct("user_id", "snapshot")).drop("snapshot", "last_paid", "load_date"))


def changed_credits(spark: SparkSession, out_dir: str, update_id: int, share: float = DEFAULT_SHARE) -> DataFrame:
    """Changes of credits per user, source, day and load date that the rows of one update bring."""
    # What earlier updates have brought is in every snapshot.
    load_date = F.when(F.col("batch_id") == update_id, F.col("load_date")).otherwise(F.lit(_BEFORE).cast("date"))
    visits, buys = (spark.read.parquet(f"{out_dir}/{name}").where(F.col("batch_id") <= update_id)
                    .withColumn("load_date", load_date).drop("batch_id") for name in ("visits", "buys"))
    loads = _loads(visits, buys)

    # Days of one snapshot can stem from several loads.
    seen = _snapshots(visits, loads).groupBy("user_id", "calendar_date", "utm_source").agg(F.sum("n_touches").alias("n_touches"))
    paid = _snapshots(buys, loads).groupBy("user_id", "calendar_date").agg(
        *(F.sum(c).alias(c) for c in ("paid", "size", "n_paid")))
    first = F.min("calendar_date").over(Window.partitionBy("user_id"))
    # Purchases and refunds can leave a sum as it was; the sum of their sizes tells that a credit has changed.
    credits = credits_of_days(seen, paid, {"credit": "paid", "size": "size"}, share).select(
        "user_id.*", *REPORT_KEYS, F.struct(
            (F.col("closing_credit") + F.col("assist_credit")).alias("billing"),
            (F.col("n_closing") + F.col("n_assist")).alias("n_credits"),
            (F.col("calendar_date") == first).cast("long").alias("registrations"),
            (F.col("closing_size") + F.col("assist_size")).alias("size")).alias("now"))
    # Rows are only ever added, so a credited day is credited in all later snapshots of its user too.
    was = F.lag("now").over(Window.partitionBy("user_id", *REPORT_KEYS).orderBy("snapshot"))
    return (credits.withColumn("was", was).where((F.col("snapshot") > F.lit(_BEFORE).cast("date")) & ~F.col("now").eqNullSafe(F.col("was")))
            .select("user_id", F.col("snapshot").alias("load_date"), *REPORT_KEYS,
                    *((F.col(f"now.{c}") - F.coalesce(F.col(f"was.{c}"), F.lit(0))).alias(c) for c in _FIGURES)))


def update_report(touches: DataFrame, purchases: DataFrame, out_dir: str, update_id: int,
                  share: float = DEFAULT_SHARE) -> DataFrame:
    """Take in the next touches and purchases, both with their ``load_date``, and return the report rows they change.

    Columns: load_date, utm_source, calendar_date, the report's figures after that load, and previous_billing
    (NULL for a new row).
    """
    spark = touches.sparkSession
    write_batch(touches.where("user_id is not null").groupBy("user_id", "calendar_date", "utm_source", "load_date")
                .agg(F.count(F.lit(1)).alias("n_touches")), f"{out_dir}/visits", update_id)
    amount = F.col("amount").cast("double")
    write_batch(purchases.where("user_id is not null and amount is not null")
                .groupBy("user_id", F.col("purchase_date").alias("calendar_date"), "load_date")
                .agg(F.sum("amount").cast("double").alias("paid"), F.sum(F.abs(amount)).alias("size"), F.count(F.lit(1)).alias("n_paid")),
                f"{out_dir}/buys", update_id)

    sums = changed_credits(spark, out_dir, update_id, share).groupBy("load_date", *REPORT_KEYS).agg(
        *(F.sum(c).alias(c) for c in _FIGURES))
    stored = read_keyed(spark, f"{out_dir}/report", REPORT_KEYS, _latest(), upto=update_id - 1)
    stored = (spark.createDataFrame([], _REPORT_SCHEMA) if stored is None else stored).alias("s")
    key = Window.partitionBy(*(F.col(f"c.{k}") for k in REPORT_KEYS)).orderBy("c.load_date")
    same = F.col("c.utm_source").eqNullSafe(F.col("s.utm_source")) & (F.col("c.calendar_date") == F.col("s.calendar_date"))

    def after(c: str):
        return (F.coalesce(F.col(f"s.{c}"), F.lit(0)) + F.sum(f"c.{c}").over(key)).cast(_FIGURES[c]).alias(c)

    known = F.col("s.load_date").isNotNull() | (F.row_number().over(key) > 1)
    changes = (sums.alias("c").join(stored, same, "left")
               .select("c.load_date", *(f"c.{k}" for k in REPORT_KEYS), *(after(c) for c in _FIGURES),
                       F.when(known, F.col("c.billing")).alias("added"))
               .withColumn("previous_billing", (F.col("billing") - F.col("added")).cast("double")).drop("added"))
    write_batch(changes, f"{out_dir}/changes", update_id)
    written = spark.read.parquet(f"{out_dir}/changes/batch_id={update_id}")
    merge_keyed(spark, f"{out_dir}/report", update_id, written.drop("previous_billing"), REPORT_KEYS, _latest())
    return _named(written, "load_date", "previous_billing")


def _named(rows: DataFrame, first: str | None = None, last: str | None = None) -> DataFrame:
    return rows.select(*([first] if first else []), *REPORT_KEYS, F.col("registrations").alias("number_of_registrations"),
                       F.col("n_credits").alias("number_of_purchases"), F.col("billing").cast("double").alias("total_billing"),
                       *([last] if last else []))


def stored_changes(spark: SparkSession, out_dir: str) -> DataFrame:
    """The report rows that every load so far has changed."""
    return _named(spark.read.parquet(f"{out_dir}/changes"), "load_date", "previous_billing")


def stored_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """The report as of the last update."""
    return _named(read_keyed(spark, f"{out_dir}/report", REPORT_KEYS, _latest()))
