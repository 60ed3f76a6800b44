"""Exact order statistics (the value at rank ceil(p*n)) computed without one big task.

A quantile sketch merged in a single reducer does not survive a billion-row scan with a tight
error bound, and an exact sort puts every value through one ordered window. Instead:

1. count each distinct value (map-side combined, shuffled by value across all reducers);
2. give each distinct value order-preserving bucket keys at two widths: sign and binary
   exponent plus 6 and 29 mantissa bits;
3. running totals over the coarse bucket counts locate, for each requested rank, the one
   bucket holding it and the number of values below it; the same is repeated inside that
   bucket with the fine keys (at most 2^23 of them per coarse bucket);
4. only the distinct values of the fine bucket found (at most about 2^23 doubles, since a
   double has 52 mantissa bits) are ordered to find the exact value.

The answer is exact, every step is an aggregate or a window over a bounded number of rows,
and a value repeated a billion times is one row after step 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.columns import fraction_parts

_LEVEL_BITS = (6, 29)         # mantissa bits of the coarse and the fine bucket keys
_EXP_OFFSET = 1100            # keeps every binary exponent of a double positive
_TOP = 1 << 60                # beyond every finite bucket: infinities and NaN


def order_bucket(v: Column, bits: int = _LEVEL_BITS[0]) -> Column:
    """A bigint that never decreases as ``v`` increases (total order of doubles, NaN last).

    Values share a key when they share sign, binary exponent and ``bits`` leading mantissa bits.
    """
    a = F.abs(v)
    e = F.floor(F.log2(a))
    m = F.floor(a / F.pow(F.lit(2.0), e) * F.lit(float(1 << bits)))
    mag = (e + F.lit(_EXP_OFFSET)) * F.lit(1 << (bits + 2)) + m
    bucket = (F.when(F.isnan(v), F.lit(_TOP + 1))
              .when(v == float("inf"), F.lit(_TOP))
              .when(v == float("-inf"), F.lit(-_TOP))
              .when(v == 0, F.lit(0))
              .when(v > 0, mag)
              .otherwise(-mag)).cast("long")
    # Never NULL for a non-NULL value; saying so keeps every use of the counts identical,
    # so Spark computes them once.
    return F.coalesce(bucket, F.lit(0).cast("long"))


def _locate(rows: DataFrame, keys: list[str], bucket: str) -> DataFrame:
    """Among ``rows`` (keys..., bucket, __c, __k, __below), the bucket holding rank ``__k``
    of each key group, with the count of values below it in ``__below``."""
    per_bucket = rows.groupBy(*keys, bucket).agg(
        F.sum("__c").alias("__bc"), F.first("__k").alias("__k"), F.first("__below").alias("__below0"))
    running = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, 0)
    per_bucket = per_bucket.withColumn("__upto", F.col("__below0") + F.sum("__bc").over(running))
    hit = (F.col("__upto") - F.col("__bc") < F.col("__k")) & (F.col("__k") <= F.col("__upto"))
    return per_bucket.where(hit).select(*keys, bucket, (F.col("__upto") - F.col("__bc")).alias("__below"))


def rank_values(df: DataFrame, value: str, fractions: Sequence[float],
                by: Sequence[str] = ()) -> DataFrame:
    """For each group of ``by`` and each fraction p, the non-NULL ``value`` at rank ceil(p*n).

    Returns ``by..., position, p, n_values, value`` with ``position`` the index of p in
    ``fractions``; groups without a non-NULL value have no rows. ``value`` is compared as a
    double.
    """
    by = list(by)
    levels = [f"__b{i}" for i in range(len(_LEVEL_BITS))]
    v = F.col(value).cast("double")
    counts = (df.where(F.col(value).isNotNull())
              .groupBy(*by, v.alias("__v"))
              .agg(F.count(F.lit(1)).alias("__c")))
    for name, bits in zip(levels, _LEVEL_BITS):
        counts = counts.withColumn(name, order_bucket(F.col("__v"), bits))

    # Coarse level: one running total per group over its coarse buckets.
    coarse = counts.groupBy(*by, levels[0]).agg(F.sum("__c").alias("__bc"))
    coarse = (coarse.withColumn("__cum", F.sum("__bc").over(
                  Window.partitionBy(*by).orderBy(levels[0]).rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("__n", F.sum("__bc").over(Window.partitionBy(*by))))
    targets = F.array(*[F.struct(F.lit(i).alias("position"), F.lit(float(p)).alias("p"),
                                 F.lit(fraction_parts(p)[0]).cast("long").alias("num"),
                                 F.lit(fraction_parts(p)[1]).cast("long").alias("den"))
                        for i, p in enumerate(fractions)])
    located = (coarse.withColumn("__t", F.explode(targets))
               .select(*by, levels[0], "__bc", "__cum", "__n", "__t.*")
               .withColumn("__k", F.greatest(F.lit(1).cast("long"),
                                             F.expr("(__n * num + den - 1) div den")))
               .where((F.col("__cum") - F.col("__bc") < F.col("__k")) & (F.col("__k") <= F.col("__cum")))
               .select(*by, levels[0], "position", "p", "__n", "__k",
                       (F.col("__cum") - F.col("__bc")).alias("__below")))

    # Finer levels: only the values inside the bucket found so far take part.
    keys = [*by, "position"]
    rows = counts.join(located, on=[*by, levels[0]], how="inner")
    for level in levels[1:]:
        found = _locate(rows, keys, level)
        rows = rows.drop("__below").join(found, on=[*keys, level], how="inner")

    order = Window.partitionBy(*keys).orderBy("__v").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("__upto", F.col("__below") + F.sum("__c").over(order))
    hit = rows.where((F.col("__upto") >= F.col("__k")) & (F.col("__upto") - F.col("__c") < F.col("__k")))
    return hit.select(*by, "position", "p", F.col("__n").alias("n_values"), F.col("__v").alias("value"))


def rank_value(df: DataFrame, value: str, p: float) -> Column:
    """The value at rank ceil(p*n) over the whole frame, as a scalar subquery column."""
    return rank_values(df, value, [p]).select("value").scalar()
