"""Small operators: ties at a maximum, key encoding, and the streamed resend removal."""

import struct

from pyspark.sql import functions as F
from tidewater.functions.columns import account_key, key_bytes
from tidewater.operators.ranking import rows_at_group_max, rows_at_max, top_per_group


def test_rows_at_max_keep_all_ties(spark):
    df = spark.createDataFrame([("a", 1, 5), ("a", 2, 5), ("a", 3, 4), ("b", 4, 1)], "g string, k int, m int")
    assert sorted(r.k for r in rows_at_max(df, "m").collect()) == [1, 2]
    assert sorted(r.k for r in rows_at_group_max(df, ["g"], "m").collect()) == [1, 2, 4]
    first = top_per_group(df, ["g"], [F.col("m").desc(), F.col("k").asc()]).collect()
    assert sorted(r.k for r in first) == [1, 4]


def test_account_keys_round_trip(spark):
    ids = [0, 1, -1, 2 ** 63 - 1, -(2 ** 63), 712530661]
    df = spark.createDataFrame([(i,) for i in ids], "id long")
    rows = df.select("id", key_bytes("id").alias("k")).select("id", "k", account_key("k").alias("back")).collect()
    for r in rows:
        assert bytes(r.k) == struct.pack(">q", r.id) and r.back == r.id
