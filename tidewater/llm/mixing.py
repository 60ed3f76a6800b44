"""Mix sources to target weights by Poisson replication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.storage import store


def repetition_rates(docs: DataFrame, weights: dict[str, float] | None = None, exponent: float = 0.5) -> DataFrame:
    """(source, rate): mean copies per document that bring each source to its share of the mix.

    The mix keeps the input's size in documents. ``weights`` gives relative target shares; a source
    it doesn't name gets none. Without it a source's share follows its size to the power
    ``exponent``, which lifts small sources. A null source is a source of its own.
    """
    sizes = docs.groupBy("source").agg(F.count("*").alias("n"))
    if weights is None:
        sizes = sizes.withColumn("weight", F.pow("n", F.lit(exponent)))
    else:
        named = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])
        sizes = sizes.withColumn("weight", F.coalesce(F.try_element_at(named, "source"), F.lit(0.0)))
    total = sizes.agg(F.struct(F.sum("n").alias("n"), F.sum("weight").alias("weight")))
    return sizes.withColumn("all", total.scalar()).select("source", F.expr(
        "if(all.weight > 0, weight / all.weight * all.n / n, 0D)").alias("rate"))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, exponent: float = 0.5,
                seed: int = 17) -> DataFrame:
    """Repeat each document a Poisson number of times with its source's rate, in random order.

    The count inverts the Poisson distribution at a uniform number hashed from the document's id and
    text, so reruns and retried tasks give the same copies. Returns the columns of ``docs`` and
    copy_no (from 1; an input column of that name is replaced). Rows are dealt to partitions and
    ordered within them by a hash of document and copy. Identical rows get identical counts; an
    empty table gives an empty result. A rate above 64 is drawn as a sum of smaller ones.
    """
    rates = (repetition_rates(docs, weights, exponent)
             .withColumn("draws", F.greatest(F.ceil(F.col("rate") / 64), F.lit(1)).cast("int"))
             .withColumn("l", F.col("rate") / F.col("draws"))
             .withColumn("cdf", F.expr("""aggregate(sequence(1, cast(ceil(l + 12 * sqrt(l) + 30) as int)),
                 struct(exp(-l) as p, exp(-l) as total, array(exp(-l)) as cdf),
                 (a, k) -> struct(a.p * l / k as p, a.total + a.p * l / k as total,
                                  concat(a.cdf, array(a.total + a.p * l / k)) as cdf)).cdf""")))
    rates = store(rates.select(F.col("source").alias("_source"), "draws", "cdf"), "rates")
    rows = docs.drop("copy_no")
    named = (rows.select(F.struct("*").alias("doc"), F.col("source").alias("_of"),
                         F.xxhash64("doc_id", "text", F.lit(seed)).alias("h"))
             .join(rates, F.col("_of").eqNullSafe(F.col("_source"))))
    copies = F.expr("""aggregate(sequence(1, draws), 0, (n, j) -> n + size(filter(cdf,
        c -> c < shiftrightunsigned(xxhash64(h, j), 11) / 9007199254740992D)))""")
    copied = (named.withColumn("n", copies).where("n > 0")
              .select("doc", "h", F.explode(F.expr("sequence(1, n)")).alias("copy_no"))
              .withColumn("place", F.xxhash64("h", "copy_no")))
    return (copied.repartition("place").sortWithinPartitions(F.xxhash64("place"))
            .select("doc.*", "copy_no"))
