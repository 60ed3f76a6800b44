"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import work_dir


def new_path(spark: SparkSession, name: str) -> str:
    """A path in the shared work folder that nothing else uses."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex}"


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    This cuts lineage (a lost executor costs a reread, not a recomputation) and gives the planner
    the table's true size, on which it decides between broadcast and shuffled joins.
    """
    path = new_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


MOST_ROWS = 1_000_000


def sent_if_small(df: DataFrame) -> DataFrame:
    """Mark a stored table of a few numbers per row to be broadcast if it has MOST_ROWS at most.

    That keeps the other side of a join, such as whole texts, from being shuffled. A larger table is
    joined as the planner sees fit.
    """
    return F.broadcast(df) if df.limit(MOST_ROWS + 1).count() <= MOST_ROWS else df
