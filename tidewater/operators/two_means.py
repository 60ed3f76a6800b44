"""One-dimensional two-means (Lloyd's iteration with k = 2) over a numeric column.

Each round is one distributed aggregate over the distinct values and their counts; only the
two centers (two doubles) return to the Spark driver between rounds. The distinct-value table
is checkpointed once, so later rounds neither rescan the source nor replay its lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.session import work_dir

_EXACT = T.DecimalType(38, 12)


def two_means(df: DataFrame, value: str, max_rounds: int = 100, checkpoint: bool = True) -> DataFrame:
    """Split the non-NULL values of ``value`` into a low and a high group by iterated two-means.

    Start with the minimum and the maximum as centers. Each round assigns every value to the
    nearer center (ties go to the low one), then moves each center to the mean of its group,
    keeping a center whose group is empty. It stops when no assignment changes, or after
    ``max_rounds``. Sums are exact decimals, so the result does not depend on partitioning.

    Returns one row: short_center, long_center, threshold, n_short, n_long, rounds.
    """
    spark = df.sparkSession
    values = (df.where(F.col(value).isNotNull())
              .groupBy(F.col(value).cast("double").alias("v"))
              .agg(F.count(F.lit(1)).alias("c")))
    if checkpoint:
        work_dir(spark)  # makes sure a shared checkpoint folder is set
        values = values.checkpoint(eager=True)
    bounds = values.agg(F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    schema = "short_center double, long_center double, threshold double, n_short long, n_long long, rounds int"
    if bounds is None or bounds["lo"] is None:
        return spark.createDataFrame([], schema)
    short_c, long_c = float(bounds["lo"]), float(bounds["hi"])
    prev = None
    rounds = 0
    n_short = n_long = 0
    while True:
        rounds += 1
        near_short = F.abs(F.col("v") - F.lit(short_c)) <= F.abs(F.col("v") - F.lit(long_c))
        if prev is None:
            changed = F.col("c")
        else:
            was_short = F.abs(F.col("v") - F.lit(prev[0])) <= F.abs(F.col("v") - F.lit(prev[1]))
            changed = F.when(near_short != was_short, F.col("c")).otherwise(F.lit(0))
        weighted = (F.col("v") * F.col("c")).cast(_EXACT)
        row = values.agg(
            F.sum(F.when(near_short, weighted)).alias("s_sum"),
            F.sum(F.when(near_short, F.col("c")).otherwise(0)).alias("s_n"),
            F.sum(F.when(~near_short, weighted)).alias("l_sum"),
            F.sum(F.when(~near_short, F.col("c")).otherwise(0)).alias("l_n"),
            F.sum(changed).alias("changed"),
        ).first()
        n_short, n_long = int(row["s_n"]), int(row["l_n"])
        new_short = float(row["s_sum"]) / n_short if n_short else short_c
        new_long = float(row["l_sum"]) / n_long if n_long else long_c
        if int(row["changed"]) == 0 or rounds >= max_rounds:
            short_c, long_c = new_short, new_long
            break
        prev = (short_c, long_c)
        short_c, long_c = new_short, new_long
    return spark.createDataFrame(
        [(short_c, long_c, (short_c + long_c) / 2.0, n_short, n_long, rounds)], schema)
