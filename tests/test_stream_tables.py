"""Keyed tables merged on read: compaction, replays and any batch split give the same rows."""

import random
import tempfile

from pyspark.sql import functions as F

from tidewater.streaming.tables import merge_keyed, read_keyed


def test_merge_keyed_matches_brute_force(spark):
    rng = random.Random(11)
    rows = [(rng.randint(1, 30), rng.randint(0, 10_000), f"s{i}") for i in range(400)]
    batches = [rows[i:i + 37] for i in range(0, len(rows), 37)]
    root = tempfile.mkdtemp(prefix="keyed-")
    prefer = [F.col("offset").desc(), F.col("state").asc()]
    for batch_id, batch in enumerate(batches):
        df = spark.createDataFrame(batch, "key int, offset int, state string")
        merge_keyed(spark, root, batch_id, df, ["key"], prefer, compact_every=2)
        if batch_id in (2, 5):  # a replayed batch rewrites the same delta and base
            merge_keyed(spark, root, batch_id, df, ["key"], prefer, compact_every=2)
    got = {r.key: (r.offset, r.state) for r in read_keyed(spark, root, ["key"], prefer).collect()}
    want = {}
    for key, offset, state in rows:
        best = want.get(key)
        if best is None or (offset, [-ord(c) for c in state]) > (best[0], [-ord(c) for c in best[1]]):
            want[key] = (offset, state)
    assert got == want
