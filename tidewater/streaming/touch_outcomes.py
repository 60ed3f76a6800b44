"""Which purchases follow each touch, as a streaming join of the touch log and the purchases.

A purchase is reported as soon as it and its touch have both arrived, in either order. Each purchase is sent to
the days whose touches it can follow, so the join is on user and day: a busy user's touches spread over many
keys, and no touch is compared with purchases of other weeks.

By default every row counts however late it is, and the join's checkpointed state keeps all of them. Give
``max_delay_days`` to bound the state: rows more than that many days behind the newest ones can then be missed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.plans.attribution import split_purchases, split_touches
from tidewater.streaming.tables import write_batch

TOUCH = ["user_id", "utm_source", "calendar_date", "touch_ts"]
PURCHASE = ["purchase_id", "purchase_date", "amount"]


def followed_touches(touch_log: DataFrame, purchases: DataFrame, days: int = 7, max_delay_days: int | None = None) -> DataFrame:
    """Each touch row with each purchase of the user on its day or up to ``days`` days later."""
    touches, bought = split_touches(touch_log)[0], split_purchases(purchases)[0]
    day = F.explode(F.sequence(F.date_sub("purchase_date", days), F.col("purchase_date"))).alias("calendar_date")
    bought = bought.select("user_id", day, *PURCHASE)
    # A watermark needs a timestamp; as a join key it lets Spark drop state older than that.
    touches, bought = (x.withColumn("day", F.col("calendar_date").cast("timestamp")) for x in (touches, bought))
    if max_delay_days is not None:
        touches, bought = (x.withWatermark("day", f"{max_delay_days} days") for x in (touches, bought))
    return touches.join(bought.drop("calendar_date"), ["user_id", "day"]).select(*TOUCH, *PURCHASE)


def _start(rows: DataFrame, name: str, out_dir: str, take, trigger: dict | None) -> StreamingQuery:
    return (rows.writeStream.queryName(f"touch-outcomes-{name}").foreachBatch(take)
            .option("checkpointLocation", f"{out_dir}/checkpoints/{name}").trigger(**(trigger or {"availableNow": True})).start())


def run_touch_outcomes(touch_log: DataFrame, purchases: DataFrame, out_dir: str, days: int = 7,
                       max_delay_days: int | None = None, trigger: dict | None = None) -> list[StreamingQuery]:
    """Start the job on two raw streams: the join, and the storing of touches and of rows without a valid date.

    Reuse ``out_dir`` to continue where the job stopped; touches and purchases that wait for each other are part
    of its checkpoint.
    """
    def keep(name: str):
        return lambda batch, n: write_batch(batch, f"{out_dir}/{name}", n)

    def keep_touches(batch: DataFrame, n: int) -> None:
        good, bad = split_touches(batch)
        write_batch(good, f"{out_dir}/touches", n)
        write_batch(bad, f"{out_dir}/quarantine/users_utm", n)

    followed = followed_touches(touch_log, purchases, days, max_delay_days)
    return [_start(followed, "join", out_dir, keep("followed"), trigger),
            _start(touch_log, "touches", out_dir, keep_touches, trigger),
            _start(split_purchases(purchases)[1], "bad-purchases", out_dir, keep("quarantine/purchases"), trigger)]


def stored_outcomes(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every touch with what followed it so far; one row without a purchase where nothing has.

    What follows a touch depends on its user and day only, so that decides which touches are still waiting.
    """
    schema = ("user_id long, utm_source string, calendar_date date, touch_ts timestamp_ntz, "
              "purchase_id long, purchase_date date, amount decimal(12,2)")
    followed = spark.read.schema(schema).parquet(f"{out_dir}/followed")
    touches = spark.read.schema(schema.partition(", purchase_id")[0]).parquet(f"{out_dir}/touches")
    waiting = touches.join(followed.select("user_id", "calendar_date").distinct(), ["user_id", "calendar_date"], "left_anti")
    return followed.select(*TOUCH, *PURCHASE).unionByName(waiting.select(*TOUCH), allowMissingColumns=True)
