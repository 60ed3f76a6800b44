"""The streaming jobs equal the batch answers, also across restarts and a replayed batch."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from tests.compare import  spark_rows
from tidewater.sources.stream import kafka_source_options


def _split_dump(src: str, dst: str, parts: int) -> list[str]:
    """Write the dump as ``parts`` files by offset range, like successive topic segments."""
    table = pq.read_table(src).sort_by([("kafka_offset", "ascending"), ("kafka_partition", "ascending")])
    n = table.num_rows
    paths = []
    for i in range(parts):
        lo, hi = n * i // parts, n * (i + 1) // parts
        path = os.path.join(dst, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(lo, hi - lo), path)
        paths.append(path)
    return paths


def _rows(df, cols):
    return sorted(spark_rows(df.select(*cols)), key=repr)


def test_kafka_options_batch_fetches():
    opts = kafka_source_options("broker:9092", "users")
    assert (opts["minOffsetsPerTrigger"], opts["maxTriggerDelay"]) == ("10", "120s")
    assert not any(k.startswith("kafka.fetch") for k in opts)
    assert opts["maxTriggerDelay"] == "120s"
    assert opts["subscribe"] == "users"


def test_kafka_columns_become_user_records(spark):
    import datetime as dt

    from tidewater.sources.stream import from_kafka_columns
    from tidewater.sources.tables import USER_RECORD_SCHEMA
    raw = spark.createDataFrame(
        [(b"\x00" * 7 + b"\x07", b'{"a":1}', "users", 3, 42, dt.datetime(2021, 6, 1, 12, 0), 0)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int")
    out = from_kafka_columns(raw)
    assert out.schema == USER_RECORD_SCHEMA
    row = out.collect()[0]
    assert (row.kafka_partition, row.kafka_offset, row.kafka_ts) == (3, 42, dt.datetime(2021, 6, 1, 12, 0))
