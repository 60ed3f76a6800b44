"""Answers stay exact when one key holds a third of all rows.

The touch log and purchases below are made up for the test: user 1 is a scripted visitor
with a third of all touches and of all purchases.
"""

import os
import random
import tempfile
from decimal import Decimal

from tests.compare import assert_same, duck
from tidewater.jobs import attribution as jobs
from tidewater.sources.tables import PURCHASE_SCHEMA, TOUCH_SCHEMA

SOURCES = [" Searchline", "Friendwall ", "Clipstream", None, "mailcast"]


def _tables(spark):
    rng = random.Random(17)
    touches, purchases = [], []
    for i in range(3000):
        user = 1 if i % 3 == 0 else rng.randint(2, 400)
        day, month = rng.randint(1, 28), rng.randint(1, 3)
        touches.append((f" {day}/{month}/2020 {rng.randint(0, 23):02d}:{rng.randint(0, 59):02d}:00", user,
                        rng.choice(SOURCES)))
    for i in range(600):
        user = 1 if i % 3 == 0 else rng.randint(2, 400)
        amount = None if i % 97 == 0 else Decimal(rng.randint(-500, 40000)) / 100
        purchases.append((10_000 + i, f" {rng.randint(1, 28)}/{rng.randint(1, 3)}/2020", user, amount))
    folder = tempfile.mkdtemp(prefix="skewed-")
    spark.createDataFrame(touches, TOUCH_SCHEMA).repartition(4).write.parquet(os.path.join(folder, "users_utm.parquet"))
    spark.createDataFrame(purchases, PURCHASE_SCHEMA).repartition(4).write.parquet(
        os.path.join(folder, "purchases.parquet"))
    return folder


def test_attribution_with_a_hot_user(spark):
    folder = _tables(spark)
    con = duck(folder)
    for name, sql in [("attribution_credits", jobs.ATTRIBUTION_CREDITS_SQL),
                      ("billing_by_source_day", jobs.BILLING_BY_SOURCE_DAY_SQL),
                      ("registrations_by_source_day", jobs.REGISTRATIONS_BY_SOURCE_DAY_SQL),
                      ("earlier_touch_lists", jobs.EARLIER_TOUCH_LISTS_SQL),
                      ("last_touch_attribution", jobs.LAST_TOUCH_ATTRIBUTION_SQL),
                      ("sessions_by_source_day", jobs.SESSIONS_BY_SOURCE_DAY_SQL)]:
        assert_same(getattr(jobs, name)(spark, folder), con, sql)
