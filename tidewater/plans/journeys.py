"""Users' journeys through marketing sources: which sources purchases depend on, and how soon users buy.

Touches are ordered within each user's day only; a user's days are then strung together by one row each. So a
scripted visitor with millions of touches is ordered in many small groups.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.plans.attribution import first_touches, purchase_days

# States of a journey. Sources are written with a leading =, a NULL source as the empty text.
START, PURCHASE, NONE = "start", "purchase", "none"


def _state(source: str = "utm_source") -> Column:
    return F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit(""))


def _source(state: str) -> Column:
    """The source that a state stands for."""
    return F.when(F.col(state) != "", F.substr(state, F.lit(2)))


def journey_steps(purchases: DataFrame, touches: DataFrame) -> DataFrame:
    """(step_from, step_to, n): how often journeys go from one source to the next.

    Each purchase day ends a journey after that day's touches; touches after the last purchase form one that ends
    in ``none``. Purchase days without a touch since the one before have no journey.
    """
    in_day = Window.partitionBy("user_id", "calendar_date").orderBy(
        F.col("touch_ts").asc_nulls_last(), F.col("utm_source").asc_nulls_first())
    ordered = touches.select("user_id", "calendar_date", _state().alias("step_to"), F.lag(_state()).over(in_day).alias("step_from"),
                             F.row_number().over(in_day).alias("at"))
    inner = ordered.where("step_from is not null").groupBy("step_from", "step_to").agg(F.count(F.lit(1)).alias("n"))

    visits = ordered.groupBy("user_id", "calendar_date").agg(F.min_by("step_to", "at").alias("first"),
                                                             F.max_by("step_to", "at").alias("last"))
    bought = purchase_days(purchases).withColumnRenamed("purchase_date", "calendar_date").withColumn("bought", F.lit(1))
    user = Window.partitionBy("user_id")
    earlier = user.orderBy(F.unix_date("calendar_date")).rangeBetween(Window.unboundedPreceding, -1)
    days = (visits.join(bought, ["user_id", "calendar_date"], "full")
            .withColumn("journey", F.coalesce(F.sum("bought").over(earlier), F.lit(0)))
            .withColumn("converts", F.coalesce(F.sum("bought").over(user), F.lit(0)) > F.col("journey"))
            .where("first is not null"))
    along = Window.partitionBy("user_id", "journey").orderBy("calendar_date")
    end = F.when(F.lead("first").over(along).isNull(), F.when(F.col("converts"), F.lit(PURCHASE)).otherwise(F.lit(NONE)))
    days = days.select("first", "last", F.coalesce(F.lag("last").over(along), F.lit(START)).alias("before"), end.alias("end"))
    outer = days.select(F.inline(F.array(F.struct(F.col("before").alias("step_from"), F.col("first").alias("step_to")),
                                         F.struct(F.col("last").alias("step_from"), F.col("end").alias("step_to")))))
    return (outer.where("step_to is not null").groupBy("step_from", "step_to").agg(F.count(F.lit(1)).alias("n"))
            .unionByName(inner).groupBy("step_from", "step_to").agg(F.sum("n").alias("n")))


def source_cut_effects(purchases: DataFrame, touches: DataFrame) -> DataFrame:
    """Chance that a journey still ends in a purchase if one source, or any two together, are dropped.

    Steps between sources form a Markov chain that ends in a purchase or in none; steps into a dropped source
    end in none. Only the step counts, one row per pair of sources, come to the driver. There one inverse gives
    N, the expected visits of each source from each other, and with it every cut: a journey is lost if it first
    meets a dropped source and would have ended in a purchase from there.
    """
    spark = purchases.sparkSession
    schema = "source_a string, source_b string, purchase_chance double, kept_share double"
    steps = journey_steps(purchases, touches).collect()
    sources = sorted({r.step_from for r in steps} - {START}, key=str.encode)  # the empty text, NULL, comes first
    if not sources:
        return spark.createDataFrame([], schema)
    at = {s: i for i, s in enumerate([*sources, START])}
    ends = at | {PURCHASE: len(at), NONE: len(at) + 1}
    counts = np.zeros((len(at), len(ends)))
    for r in steps:
        counts[at[r.step_from], ends[r.step_to]] = r.n
    chances = counts / counts.sum(axis=1, keepdims=True)
    k = len(sources)
    visits = np.linalg.inv(np.eye(k) - chances[:k, :k])
    wins = visits @ chances[:k, k + 1]
    seen = chances[k, :k] @ visits
    whole = seen @ chances[:k, k + 1]

    a, b = np.triu_indices(k)
    own = visits.diagonal()
    det = own[a] * own[b] - visits[a, b] * visits[b, a]
    alone = a == b
    det[alone] = 1
    first_a = np.where(alone, seen[a] / own[a], (seen[a] * own[b] - seen[b] * visits[b, a]) / det)
    first_b = np.where(alone, 0, (seen[b] * own[a] - seen[a] * visits[a, b]) / det)
    left = np.clip(whole - first_a * wins[a] - first_b * wins[b], 0, 1)
    left[left < 1e-14] = 0  # what rounding leaves of nothing
    names = [s[1:] if s else None for s in sources]
    return spark.createDataFrame([(names[i], names[j], float(c), float(c / whole) if whole else None)
                                  for i, j, c in zip(a, b, left)], schema)


# ---------------------------------------------------------------- Shapley values

def _source_sets(purchases: DataFrame, touches: DataFrame) -> DataFrame:
    """(sources, n_users, revenue) per distinct set of sources that users come from.

    A buyer's touches count up to the last purchase day.
    """
    buyers = purchases.groupBy("user_id").agg(F.max("purchase_date").alias("last_purchase"), F.sum("amount").alias("revenue"))
    first = touches.groupBy("user_id", _state().alias("source")).agg(F.min("calendar_date").alias("first_day"))
    users = (first.join(buyers, "user_id", "left").where("last_purchase is null or first_day <= last_purchase")
             .groupBy("user_id").agg(F.sort_array(F.collect_list("source")).alias("sources"), F.first("revenue").alias("revenue")))
    return users.groupBy("sources").agg(F.count(F.lit(1)).alias("n_users"), F.coalesce(F.sum("revenue"), F.lit(0)).cast("double").alias("revenue"))


def shapley_attribution(purchases: DataFrame, touches: DataFrame) -> DataFrame:
    """Revenue that each source adds to the combinations of sources that users come from.

    The value of a set of sources is the mean revenue of users with exactly that set. A set S of s sources
    shares its value by Shapley's rule, in which each observed subset T of t sources takes part with its own
    value v: over all orders of S, a source in T gains v / (t C(s, t)) by completing T, and one outside loses
    v / ((s - t) C(s, t)) by joining it. So only observed subsets are visited, not all of them; they are found
    by their first source.
    """
    sets = _source_sets(purchases, touches)
    whole = sets.select(F.col("sources").alias("all"), "n_users")
    parts = sets.where("revenue != 0").select(F.col("sources").alias("part"), (F.col("revenue") / F.col("n_users")).alias("value"),
                                              F.get("sources", F.lit(0)).alias("source"))
    pairs = (whole.withColumn("source", F.explode("all")).join(parts, "source")
             .where(F.size(F.array_except("part", "all")) == 0))
    s, t = F.size("all"), F.size("part")
    choose = F.aggregate(F.sequence(F.lit(1), t), F.lit(1.0), lambda x, i: x * (s - t + i) / i)
    share = F.col("n_users") * F.col("value") / choose
    gains = F.transform("part", lambda x: F.struct(x.alias("source"), (share / t).alias("credit")))
    losses = F.transform(F.array_except("all", "part"), lambda x: F.struct(x.alias("source"), (-share / (s - t)).alias("credit")))
    credits = pairs.select(F.inline(F.concat(gains, losses))).groupBy("source").agg(F.sum("credit").alias("credit"))
    users = sets.select(F.explode("sources").alias("source"), "n_users").groupBy("source").agg(F.sum("n_users").alias("n_users"))
    return users.join(credits, "source", "left").select(_source("source").alias("utm_source"), "n_users",
                                                        F.coalesce("credit", F.lit(0.0)).alias("credit"))


# ---------------------------------------------------------------- frequent sequences

def source_journeys(purchases: DataFrame, touches: DataFrame) -> DataFrame:
    """(buyer, journey, n): the orders of sources that users come from, neighbouring equal ones merged.

    A buyer's journey ends with the day of the first purchase.
    """
    bought = purchases.groupBy("user_id").agg(F.min("purchase_date").alias("bought"))
    in_day = Window.partitionBy("user_id", "calendar_date").orderBy(
        F.col("touch_ts").asc_nulls_last(), F.col("utm_source").asc_nulls_first())
    steps = (touches.select("user_id", "calendar_date", F.row_number().over(in_day).alias("at"), _state().alias("source"),
                            F.lag(_state()).over(in_day).alias("before"))
             .where("before is null or before != source").join(bought, "user_id", "left")
             .where("bought is null or calendar_date <= bought"))
    days = steps.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("calendar_date", "at", "source")))["source"].alias("all"),
                                        F.max(F.col("bought").isNotNull()).alias("buyer"))
    merged = F.filter("all", lambda x, i: (i == 0) | (x != F.get("all", i - 1)))
    return days.groupBy("buyer", merged.alias("journey")).agg(F.count(F.lit(1)).alias("n"))


def frequent_source_sequences(purchases: DataFrame, touches: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Orders of sources that at least ``min_share`` of all users with a journey have in common, and who of them buy.

    Sequences grow by one source per round. Each journey keeps what is left of it after the first match of a
    sequence, so a round looks only at the sources that can follow; sequences that too few users share are not
    grown further. Equal journeys are counted together.
    """
    journeys = source_journeys(purchases, touches).checkpoint()
    least = min_share * (journeys.agg(F.sum("n")).first()[0] or 0)
    grown = journeys.select("buyer", "n", F.array().cast("array<string>").alias("sequence"), F.col("journey").alias("left"))
    found = []
    while True:
        after = F.slice("left", (F.array_position("left", F.col("next")) + 1).cast("int"), F.greatest(F.size("left"), F.lit(1)))
        grown = (grown.select("*", F.explode(F.array_distinct("left")).alias("next"))
                 .select("buyer", "n", F.concat("sequence", F.array("next")).alias("sequence"), after.alias("left"))
                 .groupBy("buyer", "sequence", "left").agg(F.sum("n").alias("n")).checkpoint())
        frequent = (grown.groupBy("sequence").agg(F.sum("n").alias("n_users"), F.sum(F.when(F.col("buyer"), F.col("n")).otherwise(0)).alias("n_buyers"))
                    .where(F.col("n_users") >= least).checkpoint())
        found.append(frequent)
        if frequent.isEmpty():
            break
        grown = grown.join(frequent.select("sequence"), "sequence", "left_semi")
    return reduce(DataFrame.union, found).select(
        F.transform("sequence", lambda s: F.when(s != "", F.substr(s, F.lit(2)))).alias("sequence"), "n_users", "n_buyers",
        (F.col("n_buyers") / F.col("n_users")).alias("buyer_share"))


# ---------------------------------------------------------------- time to the first purchase

def first_purchase_curve(purchases: DataFrame, touches: DataFrame) -> DataFrame:
    """Share of each first source's users who haven't bought yet, by days since their first touch (Kaplan-Meier).

    Users who don't buy are followed until the latest date of any touch or purchase, and count as waiting until
    then. Users who bought before their first touch are left out.
    """
    first = first_touches(touches).select("user_id", F.col("utm_source").alias("first_source"), F.col("calendar_date").alias("since"))
    bought = purchases.groupBy("user_id").agg(F.min("purchase_date").alias("bought"))
    last = (touches.select("calendar_date").union(purchases.select("purchase_date")).agg(F.max("calendar_date"))).scalar()
    days = (first.join(bought, "user_id", "left").where("bought is null or bought >= since")
            .groupBy("first_source", F.datediff(F.coalesce("bought", last), "since").alias("days"))
            .agg(F.count(F.lit(1)).alias("n"), F.count("bought").alias("n_buyers")))
    source = Window.partitionBy("first_source")
    waiting = days.withColumn("n_waiting", F.sum("n").over(source.orderBy(F.col("days").desc()))).where("n_buyers > 0")
    left = F.product(1 - F.col("n_buyers") / F.col("n_waiting")).over(source.orderBy("days"))
    return waiting.select("first_source", "days", "n_waiting", "n_buyers", left.alias("share_not_bought"))


# ---------------------------------------------------------------- visitors that sources share

def visitor_summaries(touches: DataFrame, lg_entries: int = 14) -> DataFrame:
    """A theta sketch of the visitors of each source and day: a store to answer any period from."""
    return touches.groupBy("utm_source", "calendar_date").agg(F.theta_sketch_agg("user_id", lg_entries).alias("visitors"))


def visitor_overlap(summaries: DataFrame, period: Column, name: str, lg_entries: int = 14) -> DataFrame:
    """Visitors of any two sources and those they share, per period of days, estimated from daily summaries.

    Columns: the period as ``name``, source_a, source_b (in byte order, NULL first), visitors_a, visitors_b,
    visitors_both. Each differs from the exact count by about 1% of the two sources' visitors.
    """
    merged = (summaries.groupBy(period.alias(name), _state().alias("source"))
              .agg(F.theta_union_agg("visitors", lg_entries).alias("visitors")))
    a, b = (merged.select(name, F.col("source").alias(f"s_{x}"), F.col("visitors").alias(f"v_{x}")) for x in "ab")
    return a.join(b, name).where("s_a < s_b").select(
        name, _source("s_a").alias("source_a"), _source("s_b").alias("source_b"),
        F.theta_sketch_estimate("v_a").alias("visitors_a"), F.theta_sketch_estimate("v_b").alias("visitors_b"),
        F.theta_sketch_estimate(F.theta_intersection("v_a", "v_b")).alias("visitors_both"))
