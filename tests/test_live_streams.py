"""Live facts and touch outcomes: any split into batches, in any order, and a restart give the batch answer."""

import datetime as dt
import os

import pytest

from tests.compare import assert_same, duck
from tidewater.jobs import attribution
from tidewater.sources.stream import file_stream, kafka_source_options, mean_message_bytes
from tidewater.sources.tables import PURCHASE_SCHEMA, TOUCH_SCHEMA, USER_RECORD_SCHEMA
from tidewater.streaming.touch_outcomes import run_touch_outcomes, stored_outcomes


def _finish(queries):
    for q in queries:
        q.awaitTermination()
        assert q.exception() is None


@pytest.mark.parametrize("purchases_first", [True, False])
def test_touch_outcomes_in_any_order_of_arrival(spark, small_dir, tmp_path, purchases_first):
    landing = {name: str(tmp_path / name) for name in ("users_utm", "purchases")}
    parts = {name: spark.read.parquet(os.path.join(small_dir, f"{name}.parquet")).repartition(2).persist() for name in landing}
    for name in landing:
        parts[name].limit(0).write.parquet(landing[name])

    def run():
        touches = file_stream(spark, landing["users_utm"], TOUCH_SCHEMA, max_files_per_trigger=1)
        _finish(run_touch_outcomes(touches, file_stream(spark, landing["purchases"], PURCHASE_SCHEMA), str(tmp_path / "out")))

    for name in sorted(landing, reverse=not purchases_first):  # each run continues from the checkpoint of the one before
        parts[name].write.mode("append").parquet(landing[name])
        run()
    assert_same(stored_outcomes(spark, str(tmp_path / "out")), duck(small_dir), attribution.TOUCH_OUTCOMES_SQL)


def test_fetch_size_follows_the_topics_messages(spark):
    def options(value):
        records = spark.createDataFrame([(b"k" * 8, value, "t", 0, i, None, 0) for i in range(3)], USER_RECORD_SCHEMA)
        return kafka_source_options("host:9092", message_bytes=mean_message_bytes(records))["minOffsetsPerTrigger"]
    assert (options(b"x" * 92), options(b"x" * 9000), options(None)) == ("50", "1", "625")
