"""Stored tables that streaming batches update without ever applying a batch twice.

Each micro-batch writes under its own ``batch_id`` with overwrite, so a batch replayed after
a failure replaces its own output instead of adding to it.

Keyed tables (latest state per account, running counts per key) are merged on read: a batch
writes only its own rows, one per key it touched, as delta ``batch_id``; every
``compact_every`` batches the deltas are folded into a full base version. Reading takes the
newest base plus the later deltas and keeps, per key, the row preferred by the table's
order. A batch costs work in proportion to its own size, not the table's, and because the
preference order is a maximum, any replay or split of batches gives the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tidewater.operators.ranking import top_per_group

COMPACT_EVERY = 20


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Store one micro-batch's rows at ``root/batch_id=N``, replacing an earlier attempt."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{root}/batch_id={batch_id}")


def _try_read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def read_keyed(spark: SparkSession, root: str, keys: Sequence[str], prefer: Sequence[Column],
               upto: int | None = None) -> DataFrame | None:
    """The current rows of a keyed table: newest base plus later deltas, one row per key."""
    bases = _try_read(spark, f"{root}/base")
    base_version = -1
    if bases is not None:
        versions = bases.select("v").distinct()
        if upto is not None:
            versions = versions.where(F.col("v") <= upto)
        newest = versions.agg(F.max("v")).first()[0]
        base_version = -1 if newest is None else int(newest)
    deltas = _try_read(spark, f"{root}/delta")
    parts = []
    if base_version >= 0:
        parts.append(bases.where(F.col("v") == base_version).drop("v"))
    if deltas is not None:
        later = deltas.where(F.col("batch_id") > base_version)
        if upto is not None:
            later = later.where(F.col("batch_id") <= upto)
        parts.append(later.drop("batch_id"))
    if not parts:
        return None
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return top_per_group(rows, list(keys), list(prefer))


def merge_keyed(spark: SparkSession, root: str, batch_id: int, updates: DataFrame, keys: Sequence[str],
                prefer: Sequence[Column], compact_every: int = COMPACT_EVERY) -> None:
    """Merge one batch's rows into a keyed table (see the module notes)."""
    top_per_group(updates, list(keys), list(prefer)).write.mode("overwrite").parquet(
        f"{root}/delta/batch_id={batch_id}")
    if (batch_id + 1) % compact_every == 0:
        current = read_keyed(spark, root, keys, prefer, upto=batch_id)
        current.write.mode("overwrite").parquet(f"{root}/base/v={batch_id}")
