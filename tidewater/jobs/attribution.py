"""Attribution jobs over ``users_utm``, ``purchases`` and ``users`` in a folder of tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.plans import attribution as plan
from tidewater.plans import attribution_models as models
from tidewater.plans import journeys
from tidewater.session import job_dir, table_path, work_dir
from tidewater.sources.sinks import export_csv, replace_table, write_quarantine
from tidewater.sources.tables import read_purchases, read_touches, read_users
from tidewater.streaming.report_updates import stored_changes, update_report


def _touches(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.touches_with_date(read_touches(spark, table_path(data_dir, "users_utm")))


def _purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.purchases_clean(read_purchases(spark, table_path(data_dir, "purchases")))


def _credits(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return plan.attribution_credits(_purchases(spark, data_dir), _touches(spark, data_dir), **kw)


def _source_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.source_day_credits(_purchases(spark, data_dir), _touches(spark, data_dir))


# Loaded touches and purchases, as views for the statements below.
_INPUTS_CTE = r"""
WITH t0 AS (SELECT user_id, utm_source AS raw_source, regexp_replace(utm_date, '^\s+|\s+$', '', 'g') AS tt
            FROM users_utm),
     t1 AS (SELECT user_id, raw_source, split_part(tt, ' ', 1) AS dp,
                   regexp_replace(substr(tt, length(split_part(tt, ' ', 1)) + 2), '^\s+|\s+$', '', 'g') AS rest
            FROM t0),
     touches AS (SELECT user_id, regexp_replace(raw_source, '^\s+|\s+$', '', 'g') AS utm_source,
                        CAST(try_strptime(dp, '%d/%m/%Y') AS DATE) AS calendar_date,
                        CASE WHEN regexp_full_match(rest, '[0-9]{2}:[0-9]{2}:[0-5][0-9]')
                             THEN try_strptime(dp || ' ' || rest, '%d/%m/%Y %H:%M:%S') END AS touch_ts
                 FROM t1
                 WHERE regexp_full_match(dp, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                   AND try_strptime(dp, '%d/%m/%Y') IS NOT NULL),
     p0 AS (SELECT purchase_id, user_id, billing_amount AS amount,
                   regexp_replace(purchase_date, '^\s+|\s+$', '', 'g') AS tt FROM purchases),
     pc AS (SELECT DISTINCT purchase_id, user_id, CAST(try_strptime(tt, '%d/%m/%Y') AS DATE) AS purchase_date, amount
            FROM p0 WHERE regexp_full_match(tt, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                      AND try_strptime(tt, '%d/%m/%Y') IS NOT NULL),
     td AS (SELECT user_id, calendar_date, utm_source, count(*) AS n FROM touches GROUP BY ALL),
     paid AS (SELECT * FROM pc WHERE amount IS NOT NULL),
     closing AS (SELECT p.purchase_id, p.user_id, td.utm_source, p.purchase_date AS calendar_date,
                        'closing' AS kind, CAST(p.amount AS DOUBLE) * 0.5 AS credit
                 FROM paid p JOIN td ON td.user_id = p.user_id AND td.calendar_date = p.purchase_date),
     earlier AS (SELECT p.purchase_id, p.user_id, p.amount, td.utm_source, td.calendar_date, td.n,
                        sum(td.n) OVER (PARTITION BY p.purchase_id) AS n_earlier
                 FROM paid p JOIN td ON td.user_id = p.user_id AND td.calendar_date < p.purchase_date),
     assist AS (SELECT purchase_id, user_id, utm_source, calendar_date, 'assist' AS kind,
                       CAST(amount AS DOUBLE) * 0.5 / n_earlier AS credit FROM earlier),
     credits AS (SELECT * FROM closing UNION ALL SELECT * FROM assist),
     firsts AS (SELECT DISTINCT user_id, utm_source, calendar_date FROM credits
                QUALIFY calendar_date = min(calendar_date) OVER (PARTITION BY user_id))
"""

TOUCHES_WITH_DATE_SQL = _INPUTS_CTE + "SELECT user_id, utm_source, calendar_date, touch_ts FROM touches"


def touches_with_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded touch log; rows whose date does not parse go to a quarantine table."""
    good, bad = plan.split_touches(read_touches(spark, table_path(data_dir, "users_utm")))
    write_quarantine(bad, job_dir(spark, "quarantine/users_utm", data_dir))
    return good


PURCHASES_CLEAN_SQL = _INPUTS_CTE + "SELECT purchase_id, user_id, purchase_date, amount FROM pc"


def purchases_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per purchase id with a parsed date; bad dates go to a quarantine table."""
    good, bad = plan.split_purchases(read_purchases(spark, table_path(data_dir, "purchases")))
    write_quarantine(bad, job_dir(spark, "quarantine/purchases", data_dir))
    return good


CLOSING_CREDITS_SQL = _INPUTS_CTE + "SELECT purchase_id, user_id, utm_source, calendar_date, credit FROM closing"


def closing_credits(spark: SparkSession, data_dir: str, share: float = plan.DEFAULT_SHARE) -> DataFrame:
    """Closing credits: a share of each purchase for every source the buyer came from that day."""
    return plan.closing_credits(_purchases(spark, data_dir), _touches(spark, data_dir), share)


ASSIST_CREDITS_SQL = _INPUTS_CTE + "SELECT purchase_id, user_id, utm_source, calendar_date, credit FROM assist"


def assist_credits(spark: SparkSession, data_dir: str, share: float = plan.DEFAULT_SHARE) -> DataFrame:
    """Assist credits: the other share of each purchase split evenly over the buyer's earlier touch rows."""
    return plan.assist_credits(_purchases(spark, data_dir), _touches(spark, data_dir), share)


ATTRIBUTION_CREDITS_SQL = _INPUTS_CTE + "SELECT * FROM credits"


def attribution_credits(spark: SparkSession, data_dir: str, distinct: bool = True) -> DataFrame:
    """Every closing and assist credit of every purchase, with its kind."""
    return _credits(spark, data_dir, distinct=distinct)


EARLIER_TOUCH_LISTS_SQL = _INPUTS_CTE + """
, pairs AS (SELECT p.purchase_id, p.user_id, p.amount, t.utm_source, t.calendar_date
            FROM pc p JOIN touches t ON t.user_id = p.user_id AND t.calendar_date < p.purchase_date)
SELECT purchase_id, user_id, amount, count(*) AS n_earlier,
       count(DISTINCT utm_source) + max(CASE WHEN utm_source IS NULL THEN 1 ELSE 0 END) AS n_sources,
       list({'utm_source': utm_source, 'calendar_date': calendar_date}
            ORDER BY calendar_date, utm_source NULLS FIRST) AS touches
FROM pairs GROUP BY purchase_id, user_id, amount
"""


def earlier_touch_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per purchase, the ordered list and count of the buyer's touches before the purchase day."""
    return plan.earlier_touch_lists(_purchases(spark, data_dir), _touches(spark, data_dir))


EARLIER_TOUCH_COUNTS_SQL = _INPUTS_CTE + """
SELECT p.purchase_id, p.user_id, p.amount, count(*) AS n_earlier,
       count(DISTINCT utm_source) + max(CASE WHEN utm_source IS NULL THEN 1 ELSE 0 END) AS n_sources
FROM pc p JOIN touches t ON t.user_id = p.user_id AND t.calendar_date < p.purchase_date
GROUP BY ALL
"""


def earlier_touch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per purchase, how many touches and sources the buyer had before the purchase day."""
    return plan.earlier_touch_counts(_purchases(spark, data_dir), _touches(spark, data_dir))


BILLING_BY_SOURCE_DAY_SQL = _INPUTS_CTE + """
SELECT utm_source, calendar_date, sum(credit) AS total_billing, count(*) AS number_of_purchases
FROM credits GROUP BY ALL
"""


def billing_by_source_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credited billing and credit rows per marketing source and day."""
    return plan.billing_by_source_day(_source_days(spark, data_dir))


FIRST_CREDITED_DAY_SQL = _INPUTS_CTE + """
SELECT user_id, min(calendar_date) AS first_date, count(*) AS n_sources FROM firsts GROUP BY user_id
"""


def first_credited_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per credited user: the earliest credited day and how many sources share it."""
    return plan.first_credited_day(_source_days(spark, data_dir))


REGISTRATIONS_BY_SOURCE_DAY_SQL = _INPUTS_CTE + """
SELECT utm_source, calendar_date, count(*) AS number_of_registrations FROM firsts GROUP BY ALL
"""


def registrations_by_source_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per source and day whose first credited day it is."""
    return plan.registrations_by_source_day(_source_days(spark, data_dir))


ATTRIBUTION_REPORT_SQL = _INPUTS_CTE + """
, bill AS (SELECT utm_source, calendar_date, sum(credit) AS total_billing, count(*) AS number_of_purchases
           FROM credits GROUP BY ALL),
  reg AS (SELECT utm_source, calendar_date, count(*) AS number_of_registrations FROM firsts GROUP BY ALL)
SELECT b.utm_source, b.calendar_date, coalesce(r.number_of_registrations, 0) AS number_of_registrations,
       b.number_of_purchases, b.total_billing
FROM bill b LEFT JOIN reg r ON r.utm_source IS NOT DISTINCT FROM b.utm_source AND r.calendar_date = b.calendar_date
"""


def run_attribution(spark: SparkSession, touches_path: str, purchases_path: str, out_dir: str,
                    share: float = plan.DEFAULT_SHARE, export: bool = True,
                    table_prefix: str | None = None) -> DataFrame:
    """The whole attribution job, with stored intermediate tables.

    Loads both inputs with explicit schemas, quarantines rows whose date does not parse,
    stores the credit table, the credits summed per user, source and day and, from these sums,
    the billing, registration and report tables under ``out_dir`` (each replacing its earlier version, so a rerun gives the same tables),
    exports the report as CSV with a header, and returns the stored report. With
    ``table_prefix`` the stored tables are also registered in the catalog under
    ``<prefix>credits``, ``<prefix>source_day_credits``, ``<prefix>billing_by_source_day``, ``<prefix>registrations_by_source_day``
    and ``<prefix>attribution_report``.
    """
    def named(table: str) -> str | None:
        return f"{table_prefix}{table}" if table_prefix else None

    touches, bad_touches = plan.split_touches(read_touches(spark, touches_path))
    purchases, bad_purchases = plan.split_purchases(read_purchases(spark, purchases_path))
    write_quarantine(bad_touches, f"{out_dir}/quarantine/users_utm")
    write_quarantine(bad_purchases, f"{out_dir}/quarantine/purchases")
    # Partitioned by day: later reports over a date range read only those days.
    replace_table(plan.attribution_credits(purchases, touches, share), f"{out_dir}/credits",
                  partition_by=["calendar_date"], name=named("credits"))
    source_days = replace_table(plan.source_day_credits(purchases, touches, share), f"{out_dir}/source_day_credits",
                                name=named("source_day_credits"))
    billing = replace_table(plan.billing_by_source_day(source_days), f"{out_dir}/billing_by_source_day",
                            name=named("billing_by_source_day"))
    registrations = replace_table(plan.registrations_by_source_day(source_days), f"{out_dir}/registrations_by_source_day",
                                  name=named("registrations_by_source_day"))
    report = replace_table(plan.merge_report(billing, registrations), f"{out_dir}/attribution_report",
                           name=named("attribution_report"))
    if export:
        export_csv(report, f"{out_dir}/exports/attribution_report_csv", single_file=True)
    return report


def attribution_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the attribution job into the shared work folder and return the stored report."""
    return run_attribution(spark, table_path(data_dir, "users_utm"), table_path(data_dir, "purchases"),
                           job_dir(spark, "attribution", data_dir))


UNASSIGNED_BILLING_SQL = _INPUTS_CTE + """
, per AS (SELECT purchase_id, sum(credit) FILTER (WHERE kind = 'closing') AS c,
                 sum(credit) FILTER (WHERE kind = 'assist') AS a FROM credits GROUP BY 1)
SELECT p.purchase_id, p.user_id, p.amount, coalesce(c, 0) AS closing_credit, coalesce(a, 0) AS assist_credit,
       CAST(p.amount AS DOUBLE) - coalesce(c, 0) - coalesce(a, 0) AS unassigned
FROM paid p LEFT JOIN per USING (purchase_id)
"""


def unassigned_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per purchase: closing and assist credit and the part of the amount left unassigned."""
    return plan.unassigned_billing(_purchases(spark, data_dir), _touches(spark, data_dir))


CREDITED_REVENUE_BY_SOURCE_SQL = _INPUTS_CTE + """
SELECT utm_source, coalesce(sum(credit) FILTER (WHERE kind = 'closing'), 0) AS closing_credit,
       coalesce(sum(credit) FILTER (WHERE kind = 'assist'), 0) AS assist_credit,
       sum(credit) AS total_credit, count(DISTINCT purchase_id) AS n_purchases
FROM credits GROUP BY 1
"""


def credited_revenue_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closing, assist and total credit and credited purchases per source, all days together."""
    return plan.credited_revenue_by_source(_source_days(spark, data_dir))


TOUCHES_BY_SOURCE_DAY_SQL = _INPUTS_CTE + """
SELECT utm_source, calendar_date, count(*) AS n_touches, count(DISTINCT user_id) AS n_users FROM touches GROUP BY ALL
"""


def touches_by_source_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits and distinct visitors per marketing source and day."""
    return plan.touches_by_source_day(_touches(spark, data_dir))


def distinct_visitors_by_source_day_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits and approximate distinct visitors per source and day, for huge touch logs."""
    return plan.distinct_visitors_by_source_day_approx(_touches(spark, data_dir))


_FIRST_TOUCH = """
, ft AS (SELECT * FROM touches
         QUALIFY row_number() OVER (PARTITION BY user_id
                                    ORDER BY calendar_date, touch_ts NULLS LAST, utm_source NULLS FIRST) = 1)
"""

# Touches with the purchases of the week that follows them.
TOUCH_OUTCOMES_SQL = _INPUTS_CTE + """
SELECT t.*, pc.purchase_id, pc.purchase_date, pc.amount
FROM touches t LEFT JOIN pc ON pc.user_id = t.user_id AND pc.purchase_date BETWEEN t.calendar_date AND t.calendar_date + 7
"""


FIRST_TOUCH_ATTRIBUTION_SQL = _INPUTS_CTE + _FIRST_TOUCH + """
SELECT p.purchase_id, p.user_id, ft.utm_source, ft.calendar_date, CAST(p.amount AS DOUBLE) AS credit
FROM paid p JOIN ft ON ft.user_id = p.user_id AND ft.calendar_date <= p.purchase_date
"""


def first_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each purchase wholly to the buyer's earliest touch on or before the purchase day."""
    return plan.first_touch_attribution(_purchases(spark, data_dir), _touches(spark, data_dir))


LAST_TOUCH_ATTRIBUTION_SQL = _INPUTS_CTE + """
, c AS (SELECT p.purchase_id, p.user_id, t.utm_source, t.calendar_date, CAST(p.amount AS DOUBLE) AS credit,
               row_number() OVER (PARTITION BY p.purchase_id
                                  ORDER BY t.calendar_date DESC, t.touch_ts DESC NULLS LAST,
                                           t.utm_source NULLS FIRST) AS rn
        FROM paid p JOIN touches t ON t.user_id = p.user_id AND t.calendar_date <= p.purchase_date)
SELECT purchase_id, user_id, utm_source, calendar_date, credit FROM c WHERE rn = 1
"""


def last_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each purchase wholly to the buyer's latest touch on or before the purchase day."""
    return plan.last_touch_attribution(_purchases(spark, data_dir), _touches(spark, data_dir))


CONVERSION_BY_SOURCE_SQL = _INPUTS_CTE + """
, fv AS (SELECT utm_source, user_id, min(calendar_date) AS first_visit FROM touches GROUP BY ALL),
  lp AS (SELECT user_id, max(purchase_date) AS last_purchase FROM pc GROUP BY 1)
SELECT utm_source, count(*) AS visitors,
       count(*) FILTER (WHERE last_purchase >= first_visit) AS buyers,
       count(*) FILTER (WHERE last_purchase >= first_visit) / count(*) AS conversion_rate
FROM fv LEFT JOIN lp USING (user_id) GROUP BY 1
"""


def conversion_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source: visitors, those who buy on or after their first visit from it, and the rate."""
    return plan.conversion_by_source(_purchases(spark, data_dir), _touches(spark, data_dir))


DAYS_TO_FIRST_PURCHASE_SQL = _INPUTS_CTE + """
, fp AS (SELECT user_id, min(purchase_date) AS first_purchase FROM pc GROUP BY 1),
  ftd AS (SELECT user_id, min(calendar_date) AS first_touch FROM touches GROUP BY 1)
SELECT CAST(first_purchase - first_touch AS INTEGER) AS days, count(*) AS n_users
FROM fp JOIN ftd USING (user_id) WHERE first_touch <= first_purchase GROUP BY 1
"""


def days_to_first_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users took each number of days from first tagged visit to first purchase."""
    return plan.days_to_first_purchase(_purchases(spark, data_dir), _touches(spark, data_dir))


_REGISTERED = r"""
, u0 AS (SELECT user_id, split_part(regexp_replace(registration_date, '^\s+|\s+$', '', 'g'), ' ', 1) AS dp FROM users),
  reg AS (SELECT user_id, CAST(try_strptime(dp, '%d/%m/%Y') AS DATE) AS registration_date FROM u0
          WHERE regexp_full_match(dp, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND try_strptime(dp, '%d/%m/%Y') IS NOT NULL)
"""

REGISTRATIONS_BY_FIRST_SOURCE_SQL = _INPUTS_CTE + _FIRST_TOUCH + _REGISTERED + """
SELECT reg.registration_date, ft.utm_source AS first_source, ft.user_id IS NOT NULL AS touched, count(*) AS n_users
FROM reg LEFT JOIN ft USING (user_id) GROUP BY 1, 2, 3
"""


def registrations_by_first_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered users per registration day and the source of their first tagged visit."""
    users = read_users(spark, table_path(data_dir, "users"))
    return plan.registrations_by_first_source(users, _touches(spark, data_dir))


def markov_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit per source by the drop in conversion probability when it is removed from paths."""
    return models.markov_attribution(_purchases(spark, data_dir), _touches(spark, data_dir))


def data_driven_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit per source learned by logistic regression on touch paths."""
    return models.data_driven_attribution(_purchases(spark, data_dir), _touches(spark, data_dir))


TIME_DECAY_ATTRIBUTION_SQL = _INPUTS_CTE + """
, w AS (SELECT p.purchase_id, p.user_id, p.amount, td.utm_source, td.calendar_date,
               td.n * pow(0.5, (p.purchase_date - td.calendar_date) / 7.0) AS w
        FROM paid p JOIN td ON td.user_id = p.user_id AND td.calendar_date <= p.purchase_date)
SELECT purchase_id, user_id, utm_source, calendar_date,
       CAST(amount AS DOUBLE) * w / sum(w) OVER (PARTITION BY purchase_id) AS credit
FROM w
"""


def time_decay_attribution(spark: SparkSession, data_dir: str, half_life_days: float = 7.0) -> DataFrame:
    """Each purchase split among earlier and same-day touches, recent touches weighing more."""
    return plan.time_decay_attribution(_purchases(spark, data_dir), _touches(spark, data_dir), half_life_days)


SESSIONS_BY_SOURCE_DAY_SQL = _INPUTS_CTE + """
, ordered AS (SELECT user_id, utm_source, calendar_date, touch_ts,
                     lag(touch_ts) OVER (PARTITION BY user_id ORDER BY touch_ts, utm_source NULLS FIRST) AS prev_ts
              FROM touches WHERE touch_ts IS NOT NULL)
SELECT utm_source, calendar_date, count(user_id) AS n_sessions, count(DISTINCT user_id) AS n_users,
       count(*) - count(user_id) AS n_untimed
FROM (SELECT utm_source, calendar_date, user_id FROM ordered
      WHERE prev_ts IS NULL OR touch_ts > prev_ts + INTERVAL 30 MINUTE
      UNION ALL SELECT utm_source, calendar_date, NULL FROM touches WHERE touch_ts IS NULL)
GROUP BY ALL
"""


def sessions_by_source_day(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Visit sessions (30 minutes of inactivity end one) per source and day of their first touch."""
    return plan.sessions_by_source_day(_touches(spark, data_dir), gap_minutes)


CAMPAIGN_CREDITS_SQL = _INPUTS_CTE + """
SELECT CASE WHEN instr(utm_source, '?cmp=') > 0 THEN split_part(utm_source, '?cmp=', 1) ELSE utm_source END AS source,
       CASE WHEN instr(utm_source, '?cmp=') > 0 THEN substr(utm_source, instr(utm_source, '?cmp=') + 5) END AS campaign,
       sum(credit) AS total_credit, count(DISTINCT purchase_id) AS n_purchases
FROM credits GROUP BY 1, 2
"""


def campaign_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credited revenue and purchases per source, with campaign tags reported apart."""
    return plan.campaign_credits(_source_days(spark, data_dir))


REPEAT_BUYERS_BY_FIRST_SOURCE_SQL = _INPUTS_CTE + _FIRST_TOUCH + """
, f AS (SELECT user_id, min(purchase_date) AS first_purchase FROM pc GROUP BY 1),
  b AS (SELECT user_id, count(*) FILTER (WHERE purchase_date <= first_purchase + 30) AS n
        FROM pc JOIN f USING (user_id) GROUP BY 1)
SELECT ft.utm_source AS first_source, ft.user_id IS NOT NULL AS touched, count(*) AS n_buyers,
       count(*) FILTER (WHERE n > 1) AS n_repeat_buyers, count(*) FILTER (WHERE n > 1) / count(*) AS repeat_share
FROM b LEFT JOIN ft USING (user_id) GROUP BY 1, 2
"""


def repeat_buyers_by_first_source(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Share of buyers, by source of their first tagged visit, who buy again within 30 days."""
    return plan.repeat_buyers_by_first_source(_purchases(spark, data_dir), _touches(spark, data_dir), days)


COHORT_LIFETIME_VALUE_SQL = _INPUTS_CTE + _REGISTERED + """
, r AS (SELECT user_id, registration_date AS d, CAST(date_trunc('week', registration_date) AS DATE) AS cohort_week FROM reg),
  act AS (SELECT user_id, calendar_date AS day, user_id AS visitor, NULL AS buyer, NULL AS amount FROM touches
          UNION ALL SELECT user_id, purchase_date, NULL, user_id, amount FROM pc),
  cells AS (SELECT cohort_week, CAST((day - d) // 7 AS INTEGER) AS week_number, visitor, buyer, amount
            FROM act JOIN r USING (user_id) WHERE day >= d
            UNION ALL SELECT DISTINCT cohort_week, 0, NULL, NULL, NULL FROM r),
  agg AS (SELECT cohort_week, week_number, count(DISTINCT visitor) AS n_visitors, count(DISTINCT buyer) AS n_buyers,
                 coalesce(sum(amount), 0) AS revenue FROM cells GROUP BY 1, 2),
  n AS (SELECT cohort_week, count(*) AS n_users FROM r GROUP BY 1)
SELECT cohort_week, week_number, n_users, n_visitors, n_buyers, revenue,
       CAST(sum(revenue) OVER (PARTITION BY cohort_week ORDER BY week_number) AS DOUBLE) / n_users AS value_per_user
FROM agg JOIN n USING (cohort_week)
"""


def cohort_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors, buyers and value to date of each week's new users, for every week since they registered."""
    users = read_users(spark, table_path(data_dir, "users"))
    return plan.cohort_lifetime_value(users, _purchases(spark, data_dir), _touches(spark, data_dir))


PURCHASE_PATHS_SQL = _INPUTS_CTE + """
, days AS (SELECT user_id, purchase_date, lag(purchase_date) OVER (PARTITION BY user_id ORDER BY purchase_date) AS prev
           FROM (SELECT DISTINCT user_id, purchase_date FROM pc)),
  firsts_of AS (SELECT d.user_id, d.purchase_date, t.utm_source, t.calendar_date, t.touch_ts
                FROM days d JOIN touches t ON t.user_id = d.user_id AND t.calendar_date <= d.purchase_date
                                          AND (d.prev IS NULL OR t.calendar_date > d.prev)
                QUALIFY row_number() OVER (PARTITION BY d.user_id, d.purchase_date, t.utm_source
                                           ORDER BY t.calendar_date, t.touch_ts NULLS LAST) = 1),
  paths AS (SELECT user_id, purchase_date, min(calendar_date) AS started,
                   list(utm_source ORDER BY calendar_date, touch_ts NULLS LAST, utm_source NULLS FIRST) AS path
            FROM firsts_of GROUP BY 1, 2)
SELECT coalesce(path, []) AS path, count(*) AS n_purchases, coalesce(sum(amount), 0) AS revenue,
       avg(pc.purchase_date - started) AS mean_days
FROM pc LEFT JOIN paths USING (user_id, purchase_date) GROUP BY 1
"""


def purchase_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases, revenue and days taken per sequence of sources that led to a purchase."""
    return plan.purchase_paths(_purchases(spark, data_dir), _touches(spark, data_dir))


# ---------------------------------------------------------------- report kept up to date

def attribution_report_changes(spark: SparkSession, data_dir: str, delay: int = 2, days_per_update: int = 31,
                               out_dir: str | None = None) -> DataFrame:
    """Deliver purchases on their day and touches ``delay`` days late, and list the report rows that each load changes.

    The rows are staged by update, each with the loads of ``days_per_update`` days, and every update brings the
    stored report up to date. Pass ``out_dir`` to keep its tables in a folder of your own.
    """
    out = out_dir or f"{job_dir(spark, 'report-updates', data_dir)}/run-{uuid.uuid4().hex[:12]}"
    update = F.floor(F.unix_date("load_date") / days_per_update).alias("update")
    loads = {"touches": _touches(spark, data_dir).withColumn("load_date", F.date_add("calendar_date", delay)),
             "purchases": _purchases(spark, data_dir).withColumn("load_date", F.col("purchase_date"))}
    numbers = set()
    for name, rows in loads.items():
        rows = rows.select("*", update)
        rows.write.partitionBy("update").mode("overwrite").parquet(f"{out}/staged/{name}")
        loads[name] = spark.read.schema(rows.schema).parquet(f"{out}/staged/{name}")
        numbers |= {r[0] for r in loads[name].select("update").distinct().collect()}
    for i, number in enumerate(sorted(numbers)):
        touches, purchases = (loads[name].where(F.col("update") == number) for name in ("touches", "purchases"))
        update_report(touches, purchases, out, i)
    return stored_changes(spark, out)


# ---------------------------------------------------------------- journeys

def source_cut_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of purchases that would remain without one source, or without any two."""
    return journeys.source_cut_effects(_purchases(spark, data_dir), _touches(spark, data_dir))


def shapley_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue that each source adds to the combinations of sources that users come from."""
    return journeys.shapley_attribution(_purchases(spark, data_dir), _touches(spark, data_dir))


def frequent_source_sequences(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Orders of sources that many users' visits have in common, and how often users with each order buy."""
    work_dir(spark)  # names the checkpoint folder where the session has none
    return journeys.frequent_source_sequences(_purchases(spark, data_dir), _touches(spark, data_dir), min_share)


FIRST_PURCHASE_CURVE_SQL = _INPUTS_CTE + _FIRST_TOUCH + """,
  followed AS (SELECT ft.utm_source AS first_source, b.bought,
                      coalesce(b.bought, (SELECT greatest((SELECT max(calendar_date) FROM touches), (SELECT max(purchase_date) FROM pc))))
                        - ft.calendar_date AS days
               FROM ft LEFT JOIN (SELECT user_id, min(purchase_date) AS bought FROM pc GROUP BY 1) b ON b.user_id = ft.user_id
               WHERE b.bought IS NULL OR b.bought >= ft.calendar_date),
  steps AS (SELECT first_source, days, (SELECT count(*) FROM followed g WHERE g.first_source IS NOT DISTINCT FROM f.first_source
                                        AND g.days >= f.days) AS n_waiting, count(bought) AS n_buyers
            FROM followed f GROUP BY 1, 2 HAVING count(bought) > 0)
SELECT first_source, CAST(days AS INT) AS days, n_waiting, n_buyers,
       product(1 - n_buyers / n_waiting) OVER (PARTITION BY first_source ORDER BY days) AS share_not_bought
FROM steps
"""


def first_purchase_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """How quickly the visitors of each first source buy, counting those who haven't bought yet."""
    return journeys.first_purchase_curve(_purchases(spark, data_dir), _touches(spark, data_dir))


def visitor_overlap_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors that any two sources share per week, estimated from stored daily summaries."""
    stored = replace_table(journeys.visitor_summaries(_touches(spark, data_dir)), f"{job_dir(spark, 'visitor-summaries', data_dir)}")
    return journeys.visitor_overlap(stored, F.date_sub("calendar_date", F.weekday("calendar_date")), "week")
