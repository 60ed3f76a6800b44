"""How text filters interact: what each removes, alone and after others, in every order.

Five filters look at each document: few words, few distinct words, many capitals, listed signs, and a text
that a document with a smaller id has too. A stream takes the documents in micro-batches, in whatever order
their files arrive. Each document's failures are one bit mask, and counters per part of the corpus hold how
many documents have each mask. For every distinct text, a keyed state table keeps who has the smallest id so
far. When a smaller id arrives, the mask counted for the earlier holder is taken back and counted again as a
repeated text. So texts are read once, and the counters are always those of a full rebuild. All orders of the
filters are worked out from the counters.

A null text counts as empty, a null source as the part ''. Documents with equal ids don't make each other a
repeat; a document without an id is never a repeat and makes none. Without documents there is no row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.words import hash_words, text_buffers
from tidewater.streaming.tables import merge_keyed, read_keyed, write_batch

FILTERS = "ABCDE"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 2
SIGNS = "#$%&*|"
REPEATED = 1 << FILTERS.index("E")

_MEASURED = "doc_id long, part string, mask int, digest binary"
_COUNTER = ["part", "mask", "good", "toxic"]


def _preferred() -> list[Column]:
    """The state keeps the smallest id, in the version that knows most rows with it."""
    return [F.col("doc_id").asc(), F.size("parts").desc()]


def _measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Failures of each document that its own text decides, and the text's digest."""
    signs = np.zeros(256, bool)
    signs[[ord(c) for c in SIGNS]] = True
    for batch in batches:
        raw, bounds = text_buffers(batch.column("text"))
        words, first = hash_words(batch.column("text"), fold=False)
        masks, digests = [], []
        for i in range(len(batch)):
            text, own = raw[bounds[i]:bounds[i + 1]], words[first[i]:first[i + 1]]
            capitals = np.count_nonzero((text >= 65) & (text <= 90))
            chars = np.count_nonzero((text & 0xC0) != 0x80)
            fails = (len(own) < MIN_WORDS, 100 * len(np.unique(own)) < MIN_DISTINCT_PERCENT * len(own),
                     100 * capitals > MAX_CAPITALS_PERCENT * chars, bool(signs[text].any()))
            masks.append(sum(1 << k for k, failed in enumerate(fails) if failed))
            digests.append(hashlib.blake2b(text, digest_size=16).digest())
        yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "part": batch.column("part"),
                                          "mask": pa.array(masks, pa.int32()), "digest": pa.array(digests, pa.binary())})


def _held(holder: DataFrame, sign: int) -> DataFrame:
    """What texts' holders change in counters that have every document as a repeat; -1 takes it back."""
    repeats = F.array(F.struct(F.col("mask").alias("mask"), F.lit(sign).alias("n")),
                      F.struct(F.col("mask").bitwiseOR(F.lit(REPEATED)).alias("mask"), F.lit(-sign).alias("n")))
    return holder.select(F.explode("parts").alias("part"), "good", "toxic", repeats.alias("r")).select(
        "part", F.inline("r"), "good", "toxic")


def _take(batch: DataFrame, batch_id: int, marks: DataFrame, out_dir: str) -> None:
    """Add one micro-batch to the state and store the changes of the counters under its number."""
    spark = batch.sparkSession
    write_batch(batch.mapInArrow(_measure, _MEASURED), f"{out_dir}/measured", batch_id)
    no = F.lit(False)
    docs = (spark.read.parquet(f"{out_dir}/measured/batch_id={batch_id}").join(marks, "doc_id", "left")
            .withColumns({c: F.coalesce(c, no) for c in ("good", "toxic")}))

    # Copies of a text meet only as one candidate per task, however many there are.
    new = (docs.where("doc_id is not null").groupBy("digest", "doc_id", "mask", "good", "toxic")
           .agg(F.sort_array(F.collect_list("part")).alias("parts"))
           .groupBy("digest").agg(F.min(F.struct("doc_id", "parts", "mask", "good", "toxic")).alias("new")))
    state = read_keyed(spark, f"{out_dir}/state", ["digest"], _preferred(), upto=batch_id - 1)
    if state is None:
        state = spark.createDataFrame([], "digest binary, doc_id long, parts array<string>, mask int, good boolean, toxic boolean")
    old = state.select("digest", F.struct("doc_id", "parts", "mask", "good", "toxic").alias("old"))
    same_id = F.col("new.doc_id") == F.col("old.doc_id")
    changed = (new.join(old, "digest", "left").where("old is null or new.doc_id <= old.doc_id")
               .withColumn("new", F.when(same_id, F.col("new").withField("parts", F.concat("new.parts", "old.parts")))
                           .otherwise(F.col("new"))))
    write_batch(changed, f"{out_dir}/holders", batch_id)
    changed = spark.read.parquet(f"{out_dir}/holders/batch_id={batch_id}")
    merge_keyed(spark, f"{out_dir}/state", batch_id, changed.select("digest", "new.*"), ["digest"], _preferred())

    mask = F.when(F.col("doc_id").isNull(), F.col("mask")).otherwise(F.col("mask").bitwiseOR(F.lit(REPEATED)))
    changes = (docs.select("part", mask.alias("mask"), F.lit(1).alias("n"), "good", "toxic")
               .unionByName(_held(changed.select("new.*"), 1)).unionByName(_held(changed.where("old is not null").select("old.*"), -1)))
    write_batch(changes.groupBy(*_COUNTER).agg(F.sum("n").alias("n")).where("n != 0"), f"{out_dir}/changes", batch_id)


def count_failures(docs: DataFrame, labels: DataFrame, out_dir: str) -> DataFrame:
    """Take all that a stream of (doc_id, text, source) holds and return the counters: part, mask, good, toxic, n.

    ``labels`` (doc_id, quality, toxic) marks documents as good or toxic. Given the same ``out_dir``, a later
    call continues with the documents that have arrived since. A batch that is taken twice counts once.
    """
    marks = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce("source", F.lit("")).alias("part"))
    query = (rows.writeStream.foreachBatch(lambda batch, n: _take(batch, n, marks, out_dir)).trigger(availableNow=True)
             .option("checkpointLocation", f"{out_dir}/checkpoint").start())
    query.awaitTermination()
    return (docs.sparkSession.read.schema("part string, mask int, good boolean, toxic boolean, n long")
            .parquet(f"{out_dir}/changes").groupBy(*_COUNTER).agg(F.sum("n").alias("n")).where("n > 0"))


def audit(counters: DataFrame) -> DataFrame:
    """Per part, order of the filters and step: what the step's filter removes, and what it would have.

    Columns: part, filter_order, step; kept after the step; removed by it; redundant (fails it, but was removed
    before); unique_fails (fails nothing else); good_lost and toxic_lost among the removed; shapley, the
    filter's removals summed over all orders. A part has 128 counters at most, and each row adds up some.
    """
    cells = counters.groupBy("part").agg(F.collect_list(F.struct("mask", "good", "toxic", "n")).alias("cells"))

    def bit(k: int):
        return F.element_at(F.lit([1 << i for i in range(len(FILTERS))]), F.instr(F.lit(FILTERS), F.substring("filter_order", k, 1)))

    steps = (cells.select("part", "cells", F.explode(F.lit(["".join(p) for p in permutations(FILTERS)])).alias("filter_order"))
             .withColumn("bits", F.array(*(bit(k + 1) for k in range(len(FILTERS)))))
             .select("part", "cells", "filter_order", F.posexplode("bits").alias("at", "bit"), "bits")
             .withColumn("before", F.aggregate(F.slice("bits", F.lit(1), F.col("at")), F.lit(0), lambda a, b: a + b)))

    def total(picks):
        return F.aggregate(F.filter("cells", picks), F.lit(0).cast("long"), lambda a, c: a + c["n"])

    def fails(c, bits: str):
        return c["mask"].bitwiseAND(F.col(bits)) != 0

    removed = lambda c: ~fails(c, "before") & fails(c, "bit")
    audited = steps.select(
        "part", "filter_order", (F.col("at") + 1).alias("step"), "bit",
        total(lambda c: ~fails(c, "before") & ~fails(c, "bit")).alias("kept"), total(removed).alias("removed"),
        total(lambda c: fails(c, "before") & fails(c, "bit")).alias("redundant"),
        total(lambda c: c["mask"] == F.col("bit")).alias("unique_fails"),
        total(lambda c: removed(c) & c["good"]).alias("good_lost"), total(lambda c: removed(c) & c["toxic"]).alias("toxic_lost"))
    shapley = audited.groupBy("part", "bit").agg(F.sum("removed").alias("shapley"))
    return audited.join(shapley, ["part", "bit"]).drop("bit")
