"""Model-based attribution over touch paths: removal effects and a learned logistic model.

Both learn from every tagged visit and every purchase. A visitor's path ends in a conversion on each
day with a purchase, and the next path starts after that day; visits after the last purchase, and
those of visitors who never buy, form a path without conversion.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.plans.attribution import touch_days
from tidewater.plans.journeys import source_cut_effects

NO_SOURCE = "(no source)"
ALL_SOURCES = 2**31 - 1


def path_touches(purchases: DataFrame, touches: DataFrame) -> DataFrame:
    """(user_id, path, converted, state, n): visits per source of each path.

    Touches and purchases are summed up per user and day first, so ordering a user's days costs one
    row per day and source however often they visit.
    """
    bought = purchases.select("user_id", F.col("purchase_date").alias("calendar_date")).distinct()
    visits = (touches.groupBy("user_id", "calendar_date", F.coalesce("utm_source", F.lit(NO_SOURCE)).alias("state"))
              .agg(F.count(F.lit(1)).alias("n")))
    days = visits.withColumn("buys", F.lit(0)).unionByName(bought.withColumn("buys", F.lit(1)), allowMissingColumns=True)
    user = Window.partitionBy("user_id")
    before = user.orderBy("calendar_date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    # A day's own purchase ends the path that its visits belong to, so it doesn't count as earlier.
    same_day = Window.partitionBy("user_id", "calendar_date")
    return (days.withColumn("path", F.sum("buys").over(before) - F.sum("buys").over(same_day))
            .withColumn("converted", F.sum("buys").over(user) > F.col("path"))
            .where(F.col("state").isNotNull())
            .groupBy("user_id", "path", "converted", "state").agg(F.sum("n").alias("n")))


def markov_attribution(purchases: DataFrame, touches: DataFrame) -> DataFrame:
    """Per source: removal effect, share, and the conversions and revenue it is credited with.

    The removal effect is the part of the chance to reach a purchase that is lost when every step into the
    source ends the journey (see :func:`source_cut_effects`). Shares are removal effects normalised to sum to
    one. Revenue is that of all buyers with a journey that ends in a purchase.
    """
    won = path_touches(purchases, touches).where("converted")
    conversions = won.select("user_id", "path").distinct().agg(F.count(F.lit(1)).alias("conversions"))
    revenue = (purchases.join(won.select("user_id").distinct(), "user_id", "left_semi")
               .agg(F.coalesce(F.sum("amount").cast("double"), F.lit(0.0)).alias("revenue")))
    cuts = source_cut_effects(purchases, touches).where("source_a <=> source_b and kept_share is not null")
    effects = cuts.select(F.col("source_a").alias("utm_source"), (1 - F.col("kept_share")).alias("removal_effect"))
    share = F.col("removal_effect") / effects.agg(F.sum("removal_effect")).scalar()
    return effects.withColumn("share", share).select(
        "*", (F.col("share") * conversions.scalar()).alias("attributed_conversions"),
        (F.col("share") * revenue.scalar()).alias("attributed_revenue"))


def _source_of(state: str):
    return F.when(F.col(state) == NO_SOURCE, F.lit(None).cast("string")).otherwise(F.col(state))


def purchase_model_data(purchases: DataFrame, touches: DataFrame) -> tuple[list[str], DataFrame | None]:
    """(sources, one row per path with ``label`` = ended in a purchase and ``features``).

    Features are a sparse indicator of each source that the path visits, then the log of its length.
    """
    data = path_touches(purchases, touches).groupBy("user_id", "path", "converted").agg(
        F.sort_array(F.collect_set("state")).alias("states"), F.log1p(F.sum("n")).alias("path_length"))
    if data.isEmpty():
        return [], None
    index = CountVectorizer(inputCol="states", outputCol="visited", binary=True, vocabSize=ALL_SOURCES).fit(data)
    data = index.transform(data).withColumn("label", F.col("converted").cast("double"))
    assembler = VectorAssembler(inputCols=["visited", "path_length"], outputCol="features")
    return index.vocabulary, assembler.transform(data)


def fit_purchase_model(data: DataFrame, reg_param: float = 0.01, max_iter: int = 100):
    """Fit the logistic regression of purchase on path features (Spark ML, distributed)."""
    return LogisticRegression(regParam=reg_param, maxIter=max_iter).fit(data)


def data_driven_attribution(purchases: DataFrame, touches: DataFrame, reg_param: float = 0.01,
                            max_iter: int = 100) -> DataFrame:
    """Learn each source's effect on purchase likelihood and credit purchases by it.

    A logistic regression (Spark ML, distributed) predicts whether a path ends in a purchase from which
    sources it visited (one indicator per source), with the log of the path length
    as a control, since paths without a purchase run longer. Each purchase is then split among
    the distinct sources the buyer visited from on or before the purchase day, in proportion
    to exp(coefficient), the odds factor the model gives each source. Returns per source:
    coefficient, credited purchases and credited revenue.
    """
    spark = purchases.sparkSession
    states, data = purchase_model_data(purchases, touches)
    schema = "utm_source string, coefficient double, credited_purchases long, credited_revenue double"
    if not states:
        return spark.createDataFrame([], schema)
    model = fit_purchase_model(data, reg_param, max_iter)
    coef = [float(c) for c in model.coefficients.toArray()[:len(states)]]
    betas = spark.createDataFrame(list(zip(states, coef)), "state string, coefficient double")

    days = touch_days(touches).withColumn("state", F.coalesce(F.col("utm_source"), F.lit(NO_SOURCE)))
    paid = purchases.where(F.col("amount").isNotNull())
    pdays = paid.select("user_id", "purchase_date").distinct().alias("p")
    d = days.alias("d")
    upto = (pdays.join(d, (F.col("p.user_id") == F.col("d.user_id"))
                       & (F.col("d.calendar_date") <= F.col("p.purchase_date")))
            .select(F.col("p.user_id").alias("user_id"), F.col("p.purchase_date").alias("purchase_date"), "d.state")
            .distinct())
    per_day = Window.partitionBy("user_id", "purchase_date")
    weighted = (upto.join(betas, "state", "left")
                .withColumn("w", F.exp(F.coalesce("coefficient", F.lit(0.0))))
                .withColumn("share", F.col("w") / F.sum("w").over(per_day)))
    credits = paid.join(weighted, ["user_id", "purchase_date"]).withColumn(
        "credit", F.col("amount").cast("double") * F.col("share"))
    per_source = credits.groupBy("state").agg(
        F.countDistinct("purchase_id").alias("credited_purchases"),
        F.sum(F.col("credit").cast("decimal(38,12)")).cast("double").alias("credited_revenue"))
    return (betas.join(per_source, "state", "left")
            .select(_source_of("state").alias("utm_source"), "coefficient",
                    F.coalesce("credited_purchases", F.lit(0)).cast("long").alias("credited_purchases"),
                    F.coalesce("credited_revenue", F.lit(0.0)).alias("credited_revenue")))
