"""Multi-touch marketing attribution.

A share of each purchase (default one half) goes to every source the buyer visited from on
the purchase day (closing credit); the rest is shared evenly among the buyer's touch rows
before that day (assist credit). Credits are then reported per source and day, together
with registrations: users whose earliest credited day it is.

Scale notes. Touch logs are reduced first to one row per (user, day, source) with a count,
which collapses a scripted visitor's millions of rows into at most days x sources rows.
Every join that compares dates runs between such per-user summaries and the distinct
purchase days of the user, so its size is bounded by the calendar, not by row counts. Only
the final equi-join on (user, purchase day) meets the purchases themselves, and adaptive
execution splits a hot (user, day) partition there. The reports over credits never build
single credits: running sums over each user's days give what every source-day earns
(``source_day_credits``). Money is summed as exact decimals so a report does not depend on
partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.columns import day_first_date, day_first_timestamp, strip_ws
from tidewater.operators.ranking import top_per_group

DEFAULT_SHARE = 0.5
# Sums of money, rounded at 1e-12, so that a total is independent of row order.
_SUM_TYPE = "decimal(38,12)"


# ---------------------------------------------------------------- loading

def split_touches(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Touch log → (touches, quarantine).

    touches: user_id, utm_source (trimmed, case kept), calendar_date (day-first date before
    the first space), touch_ts (NULL when the time is missing or invalid).
    quarantine: the raw row plus ``reason`` for NULL or unparseable dates.
    """
    parsed = raw.select("user_id", "utm_source", "utm_date",
                        day_first_date("utm_date").alias("calendar_date"))
    good = parsed.where(F.col("calendar_date").isNotNull()).select(
        "user_id", strip_ws("utm_source").alias("utm_source"), "calendar_date",
        day_first_timestamp("utm_date").alias("touch_ts"))
    bad = parsed.where(F.col("calendar_date").isNull()).select(
        "utm_date", "user_id", "utm_source",
        F.when(F.col("utm_date").isNull(), "null_date").otherwise("unparseable_date").alias("reason"))
    return good, bad


def split_purchases(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Purchases → (one row per purchase id with a parsed date, quarantine of bad dates).

    Repeated rows of a purchase id are copies, so any one of them stands for the purchase.
    The amount is kept as is: NULL, zero and refunds stay.
    """
    parsed = raw.withColumn("parsed_date", day_first_date("purchase_date", allow_time=False))
    good = (parsed.where(F.col("parsed_date").isNotNull())
            .select("purchase_id", "user_id", F.col("parsed_date").alias("purchase_date"),
                    F.col("billing_amount").alias("amount"))
            .dropDuplicates(["purchase_id"]))
    bad = parsed.where(F.col("parsed_date").isNull()).select(
        "purchase_id", "purchase_date", "user_id", "billing_amount",
        F.when(F.col("purchase_date").isNull(), "null_date").otherwise("unparseable_date").alias("reason"))
    return good, bad


def touches_with_date(raw: DataFrame) -> DataFrame:
    return split_touches(raw)[0]


def purchases_clean(raw: DataFrame) -> DataFrame:
    return split_purchases(raw)[0]


# ---------------------------------------------------------------- per-user summaries

def touch_days(touches: DataFrame) -> DataFrame:
    """One row per (user_id, calendar_date, utm_source) with ``n_touches`` (repeats counted)."""
    return (touches.groupBy("user_id", "calendar_date", "utm_source")
            .agg(F.count(F.lit(1)).alias("n_touches")))


def purchase_days(purchases: DataFrame) -> DataFrame:
    return purchases.select("user_id", "purchase_date").distinct()


def earlier_source_days(purchases: DataFrame, days: DataFrame) -> DataFrame:
    """For each (user, purchase day): every earlier source-day with its touch count.
    Bounded by days x source-days per user."""
    p = purchase_days(purchases).alias("p")
    d = days.alias("d")
    pairs = p.join(d, (F.col("p.user_id") == F.col("d.user_id"))
                   & (F.col("d.calendar_date") < F.col("p.purchase_date")), "inner")
    return pairs.select(F.col("p.user_id").alias("user_id"), "p.purchase_date", "d.utm_source",
                        "d.calendar_date", "d.n_touches")


def _per_touch_row(credits: DataFrame, touches: DataFrame) -> DataFrame:
    """One credit row per contributing touch row: join the source-day credits back to the
    touch rows of that user, day and source (an equi-join, so a hot key is split by adaptive
    execution instead of being expanded inside one task)."""
    rows = touches.select(F.col("user_id").alias("__u"), F.col("calendar_date").alias("__d"),
                          F.col("utm_source").alias("__s"))
    cond = ((credits["user_id"] == rows["__u"]) & (credits["calendar_date"] == rows["__d"])
            & credits["utm_source"].eqNullSafe(rows["__s"]))
    return credits.join(rows, cond, "inner").drop("__u", "__d", "__s")


def credit_pairs(paid: DataFrame, days: DataFrame) -> DataFrame:
    """For each (user, purchase day): every source-day on or before it, with ``kind``
    (``closing`` on the purchase day, ``assist`` before it) and ``n_earlier``, the number of
    touch rows before the purchase day. One range join serves both kinds of credit; its size
    is bounded by days x source-days per user, whatever the row counts."""
    p = purchase_days(paid).alias("p")
    d = days.alias("d")
    pairs = p.join(d, (F.col("p.user_id") == F.col("d.user_id"))
                   & (F.col("d.calendar_date") <= F.col("p.purchase_date")), "inner")
    pairs = pairs.select(F.col("p.user_id").alias("user_id"), "p.purchase_date", "d.utm_source",
                         "d.calendar_date", "d.n_touches")
    kind = F.when(F.col("calendar_date") == F.col("purchase_date"), "closing").otherwise("assist")
    earlier = F.sum(F.when(kind == "assist", F.col("n_touches"))).over(Window.partitionBy("user_id", "purchase_date"))
    return pairs.withColumn("kind", kind).withColumn("n_earlier", earlier)


def attribution_credits(purchases: DataFrame, touches: DataFrame, share: float = DEFAULT_SHARE,
                        distinct: bool = True) -> DataFrame:
    """All closing and assist credits, with ``kind``.

    A closing credit is ``amount * share`` for each source the buyer visited from on the
    purchase day; an assist credit is ``amount * (1 - share) / n`` for each earlier source-day,
    n being the earlier touch rows. With ``distinct`` (the default) equal credits of one
    purchase, source and day appear once; closing and assist credits never share a day, so
    this is one row per source-day. ``distinct=False`` keeps one row per touch row.
    """
    paid = purchases.where(F.col("amount").isNotNull())
    pairs = credit_pairs(paid, touch_days(touches))
    joined = paid.join(pairs, ["user_id", "purchase_date"], "inner")
    amount = F.col("amount").cast("double")
    credit = F.when(F.col("kind") == "closing", amount * F.lit(float(share))).otherwise(
        amount * F.lit(1.0 - float(share)) / F.col("n_earlier"))
    credits = joined.select("purchase_id", "user_id", "utm_source", "calendar_date", "kind", credit.alias("credit"))
    return credits if distinct else _per_touch_row(credits, touches)


def closing_credits(purchases: DataFrame, touches: DataFrame, share: float = DEFAULT_SHARE,
                    distinct: bool = True) -> DataFrame:
    """Each source the buyer visited from on the purchase day earns ``amount * share``."""
    credits = attribution_credits(purchases, touches, share, distinct)
    return credits.where(F.col("kind") == "closing").drop("kind")


def assist_credits(purchases: DataFrame, touches: DataFrame, share: float = DEFAULT_SHARE,
                   distinct: bool = True) -> DataFrame:
    """Each earlier source-day earns ``amount * (1 - share) / n``, n = earlier touch rows."""
    credits = attribution_credits(purchases, touches, share, distinct)
    return credits.where(F.col("kind") == "assist").drop("kind")


def earlier_touch_lists(purchases: DataFrame, touches: DataFrame) -> DataFrame:
    """Per purchase, the buyer's touches before the purchase day as an ordered list.

    The list is gathered per (user, purchase day) from source-day summaries and expanded to
    one element per touch row only in the output row.
    """
    earlier = earlier_source_days(purchases, touch_days(touches))
    item = F.struct(F.col("calendar_date").alias("d"), F.col("utm_source").isNotNull().alias("has"),
                    F.col("utm_source").alias("s"), F.col("n_touches").alias("n"))
    per_day = earlier.groupBy("user_id", "purchase_date").agg(
        F.sum("n_touches").alias("n_earlier"),
        (F.countDistinct("utm_source") + F.max(F.col("utm_source").isNull().cast("int"))).alias("n_sources"),
        F.sort_array(F.collect_list(item)).alias("__items"))
    expanded = F.flatten(F.transform("__items", lambda x: F.array_repeat(
        F.struct(x["s"].alias("utm_source"), x["d"].alias("calendar_date")), x["n"].cast("int"))))
    return (purchases.join(per_day, ["user_id", "purchase_date"], "inner")
            .select("purchase_id", "user_id", "amount", "n_earlier", F.col("n_sources").cast("long"),
                    expanded.alias("touches")))


def _user_days(order: str = "asc", upto: int = -1) -> Window:
    """Each user's days before the current one in ``order``; ``upto=0`` includes the current day."""
    day = F.unix_date("calendar_date")
    return (Window.partitionBy("user_id").orderBy(day.desc() if order == "desc" else day.asc())
            .rangeBetween(Window.unboundedPreceding, upto))


def earlier_touch_counts(purchases: DataFrame, touches: DataFrame) -> DataFrame:
    """Per purchase, the buyer's touch rows before the purchase day and their distinct sources.

    The same counts as :func:`earlier_touch_lists` without the lists: running sums over each
    user's days, so neither a row nor the work grows with purchases times touches. Purchases
    without an earlier touch give no row.
    """
    per_day = _purchase_day_touches(purchases, touches).where(F.col("n_earlier") > 0)
    return (purchases.join(per_day, ["user_id", "purchase_date"], "inner")
            .select("purchase_id", "user_id", "amount", "n_earlier", "n_sources"))


def _purchase_day_touches(purchases: DataFrame, touches: DataFrame) -> DataFrame:
    """Per (user, purchase day): ``n_same_day`` sources visited from that day, and before it
    ``n_earlier`` touch rows, ``n_source_days`` source-days and ``n_sources`` sources."""
    first_day = F.min("calendar_date").over(Window.partitionBy("user_id", "utm_source"))
    visits = (touch_days(touches).withColumn("new", (F.col("calendar_date") == first_day).cast("long"))
              .groupBy("user_id", "calendar_date")
              .agg(F.sum("n_touches").alias("n_touches"), F.count(F.lit(1)).alias("sources"), F.sum("new").alias("new"))
              .withColumn("bought", F.lit(False)))
    none = F.lit(0).cast("long")
    buys = purchase_days(purchases).select(
        "user_id", F.col("purchase_date").alias("calendar_date"), none.alias("n_touches"), none.alias("sources"),
        none.alias("new"), F.lit(True).alias("bought"))
    before = _user_days()

    def earlier(c: str) -> Column:
        return F.coalesce(F.sum(c).over(before), none)

    return (visits.unionByName(buys)
            .withColumn("n_same_day", F.sum("sources").over(Window.partitionBy("user_id", "calendar_date")))
            .withColumn("n_earlier", earlier("n_touches")).withColumn("n_source_days", earlier("sources"))
            .withColumn("n_sources", earlier("new")).where("bought")
            .select("user_id", F.col("calendar_date").alias("purchase_date"), "n_same_day", "n_earlier",
                    "n_source_days", "n_sources"))


# ---------------------------------------------------------------- reports over credits

def source_day_credits(purchases: DataFrame, touches: DataFrame, share: float = DEFAULT_SHARE) -> DataFrame:
    """What each source earned from each user's visits of one day, over all purchases.

    The sums of :func:`attribution_credits` per (user, source, day), without building single
    credits. A running sum over the user's earlier days counts the touches that share a
    purchase day's assist credit; a running sum over later days adds up what those purchases
    pay to the day. One shuffle by user, and a user's group holds one row per day and source.

    Columns: user_id, utm_source, calendar_date, closing_credit, assist_credit (exact
    decimals), n_closing, n_assist (purchases). Source-days without any credit are left out.
    """
    paid = purchases.where(F.col("amount").isNotNull() & F.col("user_id").isNotNull())
    buys = (paid.groupBy("user_id", F.col("purchase_date").alias("calendar_date"))
            .agg(F.sum("amount").cast("double").alias("paid"), F.count(F.lit(1)).alias("n_paid")))
    return credits_of_days(touch_days(touches.where(F.col("user_id").isNotNull())), buys, {"credit": "paid"}, share)


def credits_of_days(visits: DataFrame, buys: DataFrame, money: dict[str, str], share: float = DEFAULT_SHARE) -> DataFrame:
    """:func:`source_day_credits` from touches and purchases that are already summed up per user and day.

    ``money`` names the columns of ``buys`` to credit: ``{"credit": "paid"}`` gives closing_credit and
    assist_credit from what was paid.
    """
    same_day = Window.partitionBy("user_id", "calendar_date")
    later = _user_days("desc")
    zero, none = F.lit(0).cast(_SUM_TYPE), F.lit(0).cast("long")
    days = (visits.withColumn("visit", F.lit(True)).unionByName(buys, allowMissingColumns=True)
            .withColumn("n_earlier", F.sum("n_touches").over(_user_days()))
            .withColumn("n_closing", F.coalesce(F.sum("n_paid").over(same_day), none))
            .withColumn("n_assist", F.coalesce(F.sum("n_paid").over(later), none)))
    for name, paid in money.items():
        closing = (F.col(paid) * F.lit(float(share))).cast(_SUM_TYPE)
        # NULL where the buyer has no earlier touch, so that nobody earns it
        assist = (F.col(paid) * F.lit(1.0 - float(share)) / F.col("n_earlier")).cast(_SUM_TYPE)
        days = (days.withColumn(f"closing_{name}", F.coalesce(F.sum(closing).over(same_day), zero))
                .withColumn(f"assist_{name}", F.coalesce(F.sum(assist).over(later), zero)))
    return (days.where(F.col("visit") & (F.col("n_closing") + F.col("n_assist") > 0))
            .select("user_id", "utm_source", "calendar_date", *(f"{kind}_{name}" for name in money for kind in ("closing", "assist")),
                    "n_closing", "n_assist"))


def billing_by_source_day(source_days: DataFrame) -> DataFrame:
    """Credited billing and credits per source and day (a NULL source is its own group).

    This and the next reports read the table of :func:`source_day_credits`.
    """
    return source_days.groupBy("utm_source", "calendar_date").agg(
        F.sum(F.col("closing_credit") + F.col("assist_credit")).cast("double").alias("total_billing"),
        F.sum(F.col("n_closing") + F.col("n_assist")).alias("number_of_purchases"))


def _first_day_sources(source_days: DataFrame) -> DataFrame:
    """(user_id, utm_source, calendar_date) of each user's earliest credited day."""
    first = F.min("calendar_date").over(Window.partitionBy("user_id"))
    return (source_days.select("user_id", "utm_source", "calendar_date").withColumn("first_date", first)
            .where(F.col("calendar_date") == F.col("first_date")))


def first_credited_day(source_days: DataFrame) -> DataFrame:
    """Per credited user: the earliest credited day and how many sources share it."""
    return (_first_day_sources(source_days).groupBy("user_id")
            .agg(F.min("first_date").alias("first_date"), F.count(F.lit(1)).alias("n_sources")))


def registrations_by_source_day(source_days: DataFrame) -> DataFrame:
    """Users per source and day whose first credited day it is (once per source and day)."""
    return (_first_day_sources(source_days).groupBy("utm_source", "calendar_date")
            .agg(F.count(F.lit(1)).alias("number_of_registrations")))


def merge_report(billing: DataFrame, registrations: DataFrame) -> DataFrame:
    """Join billing and registrations null-safely on (source, day); missing counts become 0.

    Registrations derive from credits, so each finds its billing row and a left join from
    billing keeps every source-day that holds a credit.
    """
    b, r = billing.alias("b"), registrations.alias("r")
    cond = (F.col("b.utm_source").eqNullSafe(F.col("r.utm_source"))
            & (F.col("b.calendar_date") == F.col("r.calendar_date")))
    return b.join(r, cond, "left").select(
        F.col("b.utm_source").alias("utm_source"), F.col("b.calendar_date").alias("calendar_date"),
        F.coalesce(F.col("r.number_of_registrations"), F.lit(0)).cast("long").alias("number_of_registrations"),
        F.col("b.number_of_purchases").alias("number_of_purchases"),
        F.col("b.total_billing").alias("total_billing"))


def attribution_report(source_days: DataFrame) -> DataFrame:
    """Registrations, credited purchases and billing per source and day."""
    return merge_report(billing_by_source_day(source_days), registrations_by_source_day(source_days))


def unassigned_billing(purchases: DataFrame, touches: DataFrame, share: float = DEFAULT_SHARE) -> DataFrame:
    """Per purchase with an amount: its closing and assist credit and the unassigned rest.

    Every source of the purchase day earns ``share`` of the amount; each earlier source-day
    earns the other share divided by the earlier touch rows.
    """
    paid = purchases.where(F.col("amount").isNotNull())
    amount = F.col("amount").cast("double")
    closing = amount * F.lit(float(share)) * F.col("n_same_day")
    assist = F.when(F.col("n_earlier") > 0,
                    amount * F.lit(1.0 - float(share)) * F.col("n_source_days") / F.col("n_earlier"))
    zero = F.lit(0.0)
    return (paid.join(_purchase_day_touches(paid, touches), ["user_id", "purchase_date"], "left")
            .select("purchase_id", "user_id", "amount", F.coalesce(closing, zero).alias("closing_credit"),
                    F.coalesce(assist, zero).alias("assist_credit"))
            .withColumn("unassigned", amount - F.col("closing_credit") - F.col("assist_credit")))


def _credited_users(source_days: DataFrame, *source: Column) -> DataFrame:
    """Credits per user and source. ``n_purchases`` counts distinct purchases: a source-day earns
    from every purchase on or after it, so the user's earliest one from the source has them all."""
    return source_days.groupBy("user_id", *source).agg(
        F.sum("closing_credit").alias("closing"), F.sum("assist_credit").alias("assist"),
        F.max(F.col("n_closing") + F.col("n_assist")).alias("n_purchases"))


def credited_revenue_by_source(source_days: DataFrame) -> DataFrame:
    """Closing, assist and total credit and credited purchases per source, all days together."""
    agg = _credited_users(source_days, F.col("utm_source")).groupBy("utm_source").agg(
        F.sum("closing").alias("c"), F.sum("assist").alias("a"), F.sum("n_purchases").alias("n_purchases"))
    return agg.select("utm_source", F.col("c").cast("double").alias("closing_credit"),
                      F.col("a").cast("double").alias("assist_credit"),
                      (F.col("c") + F.col("a")).cast("double").alias("total_credit"), "n_purchases")


# ---------------------------------------------------------------- touch statistics and single-touch models

def touches_by_source_day(touches: DataFrame) -> DataFrame:
    """Visits and distinct visitors per source and day."""
    return touches.groupBy("utm_source", "calendar_date").agg(
        F.count(F.lit(1)).alias("n_touches"), F.countDistinct("user_id").alias("n_users"))


def distinct_visitors_by_source_day_approx(touches: DataFrame, lg_registers: int = 12) -> DataFrame:
    """Visits (exact) and distinct visitors (estimated) per source and day.

    A HyperLogLog sketch of 2^``lg_registers`` registers counts small groups nearly exactly and large
    ones to about 1.6%, in bounded memory and one pass.
    """
    return touches.groupBy("utm_source", "calendar_date").agg(
        F.count(F.lit(1)).alias("n_touches"),
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_registers)).alias("n_users_approx"))


def _earliest_order() -> list[Column]:
    return [F.col("calendar_date").asc(), F.col("touch_ts").asc_nulls_last(), F.col("utm_source").asc_nulls_first()]


def first_touches(touches: DataFrame) -> DataFrame:
    """Each user's earliest touch (day, then time with NULL last, then source with NULL first)."""
    return top_per_group(touches, ["user_id"], _earliest_order())


def first_touch_attribution(purchases: DataFrame, touches: DataFrame) -> DataFrame:
    """Each purchase wholly to the buyer's earliest touch on or before the purchase day."""
    first = first_touches(touches).select("user_id", "utm_source", "calendar_date")
    paid = purchases.where(F.col("amount").isNotNull())
    return (paid.join(first, "user_id", "inner").where(F.col("calendar_date") <= F.col("purchase_date"))
            .select("purchase_id", "user_id", "utm_source", "calendar_date",
                    F.col("amount").cast("double").alias("credit")))


def last_touch_attribution(purchases: DataFrame, touches: DataFrame) -> DataFrame:
    """Each purchase wholly to the buyer's latest touch on or before the purchase day."""
    day_last = top_per_group(touches, ["user_id", "calendar_date"],
                             [F.col("touch_ts").desc_nulls_last(), F.col("utm_source").asc_nulls_first()])
    visits = day_last.select("user_id", "calendar_date", F.struct("utm_source", "calendar_date").alias("touch"))
    paid = purchases.where(F.col("amount").isNotNull())
    buys = purchase_days(paid).withColumnRenamed("purchase_date", "calendar_date").withColumn("bought", F.lit(True))
    # One ordered pass over each user's days carries the latest touch forward to the purchase days.
    latest = F.last("touch", ignorenulls=True).over(_user_days(upto=0))
    best = (visits.unionByName(buys, allowMissingColumns=True).withColumn("latest", latest)
            .where(F.col("bought") & F.col("latest").isNotNull())
            .select("user_id", F.col("calendar_date").alias("purchase_date"), "latest"))
    return (paid.join(best, ["user_id", "purchase_date"], "inner")
            .select("purchase_id", "user_id", "latest.utm_source", "latest.calendar_date",
                    F.col("amount").cast("double").alias("credit")))


def conversion_by_source(purchases: DataFrame, touches: DataFrame) -> DataFrame:
    """Per source: visitors, those who buy on or after their first visit from it, and the rate."""
    first = touches.groupBy("utm_source", "user_id").agg(F.min("calendar_date").alias("first_visit"))
    last_buy = purchases.groupBy("user_id").agg(F.max("purchase_date").alias("last_purchase"))
    joined = first.join(last_buy, "user_id", "left")
    bought = (F.col("last_purchase") >= F.col("first_visit")).cast("int")
    return (joined.groupBy("utm_source")
            .agg(F.count(F.lit(1)).alias("visitors"), F.coalesce(F.sum(bought), F.lit(0)).cast("long").alias("buyers"))
            .withColumn("conversion_rate", F.col("buyers") / F.col("visitors")))


def days_to_first_purchase(purchases: DataFrame, touches: DataFrame) -> DataFrame:
    """How many users took each number of days from first tagged visit to first purchase."""
    fp = purchases.groupBy("user_id").agg(F.min("purchase_date").alias("first_purchase"))
    ft = touches.groupBy("user_id").agg(F.min("calendar_date").alias("first_touch"))
    j = fp.join(ft, "user_id", "inner").where(F.col("first_touch") <= F.col("first_purchase"))
    return (j.select(F.datediff("first_purchase", "first_touch").cast("int").alias("days"))
            .groupBy("days").agg(F.count(F.lit(1)).alias("n_users")))


def registrations_by_first_source(users: DataFrame, touches: DataFrame) -> DataFrame:
    """Registered users per registration day, source of their first tagged visit, and whether touched."""
    reg = (users.select("user_id", day_first_date("registration_date").alias("registration_date"))
           .where(F.col("registration_date").isNotNull()))
    first = first_touches(touches).select("user_id", F.col("utm_source").alias("first_source"),
                                          F.lit(True).alias("touched"))
    j = reg.join(first, "user_id", "left")
    return (j.groupBy("registration_date", "first_source",
                      F.coalesce(F.col("touched"), F.lit(False)).alias("touched"))
            .agg(F.count(F.lit(1)).alias("n_users")))


def time_decay_attribution(purchases: DataFrame, touches: DataFrame, half_life_days: float = 7.0) -> DataFrame:
    """Split each purchase among the buyer's touches on or before the purchase day, each touch
    row weighted by 2^(-days before the purchase / half_life_days).

    One row per purchase and source-day; the credits of a purchase sum to its amount. It is
    computed from the same bounded (user, purchase day) x source-day pairs as the other
    credits, so a scripted visitor's touches never meet its purchases row by row.
    """
    paid = purchases.where(F.col("amount").isNotNull())
    pairs = credit_pairs(paid, touch_days(touches))
    age = F.datediff("purchase_date", "calendar_date").cast("double")
    weight = F.col("n_touches") * F.pow(F.lit(0.5), age / F.lit(float(half_life_days)))
    pairs = pairs.withColumn("w", weight).withColumn(
        "w_sum", F.sum("w").over(Window.partitionBy("user_id", "purchase_date")))
    return (paid.join(pairs, ["user_id", "purchase_date"], "inner")
            .select("purchase_id", "user_id", "utm_source", "calendar_date",
                    (F.col("amount").cast("double") * F.col("w") / F.col("w_sum")).alias("credit")))


def session_starts(touches: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Touches (with a time) that open a session: the user's previous touch is more than
    ``gap_minutes`` earlier, or there is none.

    Touches are ordered only within blocks of ``gap_minutes`` per user; a block's first touch
    looks back to the last touch time of the user's previous touched block (one row per
    block, so that window grows with the calendar, not with the rows). A scripted visitor
    is thereby split into many small ordered groups instead of one.
    """
    timed = touches.where(F.col("touch_ts").isNotNull()).select("user_id", "utm_source", "calendar_date", "touch_ts")
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    timed = timed.withColumn("__blk", F.floor(F.timestamp_diff("MINUTE", epoch, F.col("touch_ts"))
                                               / F.lit(int(gap_minutes))))
    in_block = Window.partitionBy("user_id", "__blk").orderBy(
        F.col("touch_ts").asc(), F.col("utm_source").asc_nulls_first())
    timed = timed.withColumn("prev_ts", F.lag("touch_ts").over(in_block))
    blocks = timed.groupBy("user_id", "__blk").agg(F.max("touch_ts").alias("blk_last"))
    blocks = blocks.withColumn("prev_blk_last", F.lag("blk_last").over(
        Window.partitionBy("user_id").orderBy("__blk"))).drop("blk_last")
    timed = timed.join(blocks, ["user_id", "__blk"], "left")
    previous = F.coalesce(F.col("prev_ts"), F.col("prev_blk_last"))
    gap = F.make_dt_interval(mins=F.lit(int(gap_minutes)))
    return (timed.where(previous.isNull() | (F.col("touch_ts") > previous + gap))
            .select("user_id", "utm_source", "calendar_date", "touch_ts"))


def sessions_by_source_day(touches: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions and distinct users per source and day of the session's first touch.

    A touch without a time belongs to no session; ``n_untimed`` counts these per source and day.
    """
    starts = session_starts(touches, gap_minutes).select("utm_source", "calendar_date", "user_id", F.lit(True).alias("timed"))
    untimed = touches.where(F.col("touch_ts").isNull()).select(
        "utm_source", "calendar_date", F.lit(None).cast("long").alias("user_id"), F.lit(False).alias("timed"))
    return starts.unionByName(untimed).groupBy("utm_source", "calendar_date").agg(
        F.count_if("timed").alias("n_sessions"), F.countDistinct("user_id").alias("n_users"),
        F.count_if(~F.col("timed")).alias("n_untimed"))


def campaign_credits(source_days: DataFrame) -> DataFrame:
    """Credited revenue and purchases per source and campaign.

    A source written ``Name?cmp=campaign`` is reported as source ``Name`` with that campaign;
    other sources have a NULL campaign. Case is kept, as everywhere else.
    """
    text = F.col("utm_source")
    has_campaign = F.instr(text, "?cmp=") > 0
    source = F.when(has_campaign, F.substring_index(text, "?cmp=", 1)).otherwise(text).alias("source")
    campaign = F.when(has_campaign, F.expr("substr(utm_source, instr(utm_source, '?cmp=') + 5)")).alias("campaign")
    return _credited_users(source_days, source, campaign).groupBy("source", "campaign").agg(
        F.sum(F.col("closing") + F.col("assist")).cast("double").alias("total_credit"),
        F.sum("n_purchases").alias("n_purchases"))


# ---------------------------------------------------------------- buyers and cohorts

def repeat_buyers_by_first_source(purchases: DataFrame, touches: DataFrame, days: int = 30) -> DataFrame:
    """Buyers per source of their first tagged visit, and how many buy again within ``days`` days
    of their first purchase (a second purchase on the same day counts)."""
    per_day = purchases.groupBy("user_id", "purchase_date").agg(F.count(F.lit(1)).alias("n"))
    since_first = F.datediff("purchase_date", F.min("purchase_date").over(Window.partitionBy("user_id")))
    buyers = (per_day.withColumn("soon", F.when(since_first <= days, F.col("n")))
              .groupBy("user_id").agg((F.sum("soon") > 1).cast("long").alias("repeats")))
    first = first_touches(touches).select("user_id", F.col("utm_source").alias("first_source"),
                                          F.lit(True).alias("touched"))
    return (buyers.join(first, "user_id", "left")
            .groupBy("first_source", F.coalesce("touched", F.lit(False)).alias("touched"))
            .agg(F.count(F.lit(1)).alias("n_buyers"), F.sum("repeats").alias("n_repeat_buyers"))
            .withColumn("repeat_share", F.col("n_repeat_buyers") / F.col("n_buyers")))


def cohort_lifetime_value(users: DataFrame, purchases: DataFrame, touches: DataFrame) -> DataFrame:
    """Visitors, buyers, revenue and revenue to date per user, by week of registration and weeks since.

    Weeks are counted from each user's own registration day. Visits and purchases are summed up
    per user and day before they meet the users; those before registration are left out.
    """
    registered = day_first_date("registration_date")
    reg = (users.select("user_id", registered.alias("registered")).where(F.col("registered").isNotNull())
           .withColumn("cohort_week", F.date_sub("registered", F.weekday("registered"))))
    visits = touches.select("user_id", F.col("calendar_date").alias("day")).distinct().withColumn("visits", F.lit(1))
    buys = purchases.groupBy("user_id", F.col("purchase_date").alias("day")).agg(
        F.sum("amount").alias("revenue"), F.lit(1).alias("buys"))
    week = F.floor(F.datediff("day", "registered") / F.lit(7)).cast("int")
    weekly = (visits.unionByName(buys, allowMissingColumns=True).join(reg, "user_id")
              .where(F.col("day") >= F.col("registered"))
              .groupBy("cohort_week", week.alias("week_number"), "user_id")
              .agg(F.max("visits").alias("visits"), F.max("buys").alias("buys"), F.sum("revenue").alias("revenue")))
    cohorts = reg.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("n_users"))
    # Every cohort has a first week, even without any visit or purchase in it.
    first_weeks = cohorts.select("cohort_week", F.lit(0).alias("week_number"))
    money = "decimal(22,2)"
    cells = (weekly.unionByName(first_weeks, allowMissingColumns=True).groupBy("cohort_week", "week_number")
             .agg(F.count("visits").alias("n_visitors"), F.count("buys").alias("n_buyers"),
                  F.coalesce(F.sum("revenue"), F.lit(0)).cast(money).alias("revenue")))
    to_date = F.sum("revenue").over(Window.partitionBy("cohort_week").orderBy("week_number"))
    return (cells.join(cohorts, "cohort_week").withColumn("value_per_user", to_date.cast("double") / F.col("n_users"))
            .select("cohort_week", "week_number", "n_users", "n_visitors", "n_buyers", "revenue", "value_per_user"))


def purchase_paths(purchases: DataFrame, touches: DataFrame) -> DataFrame:
    """Purchases, revenue and mean days per sequence of sources that led to them.

    A path starts after the buyer's previous purchase day and ends on the purchase day; it names
    each source once, in order of its first visit. Purchases without a visit have the empty path.
    Visits are reduced to one row per user, day and source before a user's days are ordered.
    """
    at = F.struct(F.col("calendar_date").alias("day"), F.col("touch_ts").isNull().alias("untimed"), F.col("touch_ts").alias("ts"))
    visits = touches.groupBy("user_id", "calendar_date", "utm_source").agg(F.min(at).alias("at"))
    buys = purchases.groupBy("user_id", F.col("purchase_date").alias("calendar_date")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("revenue"))
    path = F.coalesce(F.count("n").over(_user_days()), F.lit(0))
    sources = (visits.unionByName(buys, allowMissingColumns=True).withColumn("path", path)
               .groupBy("user_id", "path", F.col("at").isNotNull().alias("visit"), "utm_source")
               .agg(F.min("at").alias("at"), F.sum("n").alias("n"), F.sum("revenue").alias("revenue"),
                    F.max("calendar_date").alias("day")))
    step = F.when(F.col("visit"), F.struct("at", F.col("utm_source").isNotNull().alias("named"), "utm_source"))
    paths = (sources.groupBy("user_id", "path")
             .agg(F.sort_array(F.collect_list(step)).alias("steps"), F.sum("n").alias("n"),
                  F.sum("revenue").alias("revenue"), F.max(F.when(~F.col("visit"), F.col("day"))).alias("bought"))
             .where(F.col("n").isNotNull()))
    days = F.datediff("bought", F.get("steps", F.lit(0))["at"]["day"])
    return (paths.select(F.transform("steps", lambda x: x["utm_source"]).alias("path"), "n", "revenue", days.alias("days"))
            .groupBy("path").agg(
                F.sum("n").alias("n_purchases"),
                F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(22,2)").alias("revenue"),
                (F.sum(F.col("days") * F.col("n")) / F.sum(F.when(F.col("days").isNotNull(), F.col("n")))).alias("mean_days")))
