"""Top-k selection with deterministic tie-breaking.

Per-group top-k uses ``row_number`` over a partitioned window filtered to ``<= k``; Spark
plans it as a partial ``WindowGroupLimit`` before the shuffle, so a hot group sends at most
k rows per map task. A global top-k is an ordered ``limit``, which Spark runs as a per-task
top-k followed by one small merge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int = 1,
                  rank_col: str | None = None) -> DataFrame:
    """The first ``k`` rows of each group of ``by`` under ``order`` (which must break ties)."""
    name = rank_col or "__rank"
    w = Window.partitionBy(*by).orderBy(*order)
    out = df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)
    return out if rank_col else out.drop(name)


def top_rows(df: DataFrame, order: Sequence[Column], k: int = 1) -> DataFrame:
    """The first ``k`` rows of the whole frame under ``order``."""
    return df.orderBy(*order).limit(k)


def rows_at_max(df: DataFrame, metric: str) -> DataFrame:
    """Every row whose ``metric`` equals the frame's maximum (all ties kept)."""
    top = df.agg(F.max(metric)).scalar()
    return df.where(F.col(metric) == top)


def rows_at_group_max(df: DataFrame, by: Sequence[str], metric: str) -> DataFrame:
    """Every row whose ``metric`` equals the maximum of its group (all ties kept)."""
    w = Window.partitionBy(*by).orderBy(F.col(metric).desc())
    return (df.withColumn("__rank", F.rank().over(w))
            .where(F.col("__rank") == 1).drop("__rank"))


def positions(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Number rows 1, 2, ... under ``order``.

    The window has no partition key, so all rows meet in one task: use it only on frames
    whose size is bounded by a dimension (zones, hours, segments), never on facts.
    """
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))
