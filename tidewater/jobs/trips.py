"""Trip analytics jobs over ``taxi_trips`` and ``taxi_zones`` in a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.plans import trips as plan
from tidewater.operators.two_means import two_means
from tidewater.session import job_dir, table_path
from tidewater.sources.sinks import replace_table, write_quarantine
from tidewater.sources.tables import read_trips, read_zones


def _trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_trips(spark, table_path(data_dir, "taxi_trips"))


def _zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_zones(spark, table_path(data_dir, "taxi_zones"))


# ------------------------------------------------------------------ zone totals

PASSENGERS_BY_LOCATION_SQL = """
SELECT 'pickup' AS role, pu_location_id AS location_id,
       CAST(sum(passenger_count) AS BIGINT) AS total_passengers, count(*) AS n_trips
FROM taxi_trips GROUP BY pu_location_id
UNION ALL
SELECT 'dropoff', do_location_id, CAST(sum(passenger_count) AS BIGINT), count(*)
FROM taxi_trips GROUP BY do_location_id
"""


def passengers_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passenger sums and trip counts per pickup location and per drop-off location."""
    return plan.passengers_by_location(_trips(spark, data_dir))


_ZONE_TOTALS_CTE = """
WITH pu AS (SELECT pu_location_id AS location_id, CAST(coalesce(sum(passenger_count), 0) AS BIGINT) AS pickup_passengers
            FROM taxi_trips GROUP BY 1),
     dr AS (SELECT do_location_id AS location_id, CAST(coalesce(sum(passenger_count), 0) AS BIGINT) AS dropoff_passengers
            FROM taxi_trips GROUP BY 1),
     tot AS (SELECT location_id, pickup_passengers, dropoff_passengers,
                    pickup_passengers + dropoff_passengers AS total_passengers
             FROM pu JOIN dr USING (location_id)),
     ranked AS (SELECT *, CAST(row_number() OVER (ORDER BY total_passengers DESC, location_id) AS INTEGER) AS position
                FROM tot)
"""

ZONE_PASSENGER_TOTALS_SQL = _ZONE_TOTALS_CTE + """
SELECT location_id, pickup_passengers, dropoff_passengers, total_passengers, position FROM ranked
"""


def zone_passenger_totals(spark: SparkSession, data_dir: str, how: str = "inner") -> DataFrame:
    """Pickup plus drop-off passengers per zone, numbered from the largest."""
    return plan.zone_passenger_totals(_trips(spark, data_dir), how)


BUSIEST_ZONE_SQL = _ZONE_TOTALS_CTE + """
SELECT r.location_id, z.zone, r.total_passengers
FROM ranked r LEFT JOIN taxi_zones z ON z.location_id = r.location_id
WHERE r.position = 1
"""


def busiest_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone with most passengers picked up plus dropped off, with its stored name."""
    return plan.busiest_zone(_trips(spark, data_dir), _zones(spark, data_dir))


TOP_ZONES_SQL = _ZONE_TOTALS_CTE + """
SELECT r.position, r.location_id, z.zone, z.borough, r.total_passengers
FROM ranked r LEFT JOIN taxi_zones z ON z.location_id = r.location_id
WHERE r.position <= 10
"""


def top_zones(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k zones (default 10) with most passengers picked up plus dropped off, with names."""
    return plan.top_zones(_trips(spark, data_dir), _zones(spark, data_dir), k)


BUSIEST_ZONE_BY_BOROUGH_SQL = _ZONE_TOTALS_CTE + """
, named AS (SELECT z.borough, r.location_id, z.zone, r.total_passengers,
                   row_number() OVER (PARTITION BY z.borough ORDER BY r.total_passengers DESC, r.location_id) AS rn
            FROM ranked r JOIN taxi_zones z ON z.location_id = r.location_id)
SELECT borough, location_id, zone, total_passengers FROM named WHERE rn = 1
"""


def busiest_zone_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per borough, its zone with most passengers picked up plus dropped off."""
    return plan.busiest_zone_by_borough(_trips(spark, data_dir), _zones(spark, data_dir))


TRIPS_WITH_ZONES_SQL = """
SELECT t.*, p.zone AS pickup_zone, p.borough AS pickup_borough,
       d.zone AS dropoff_zone, d.borough AS dropoff_borough
FROM taxi_trips t
LEFT JOIN taxi_zones p ON p.location_id = t.pu_location_id
LEFT JOIN taxi_zones d ON d.location_id = t.do_location_id
"""


def trips_with_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip with the names and boroughs of its pickup and drop-off zones."""
    return plan.trips_with_zones(_trips(spark, data_dir), _zones(spark, data_dir))


# The zone with the most pickups (ties to the lowest id) stands in when no zone is named.
TRIPS_FROM_ZONE_SQL = """
WITH busiest AS (SELECT pu_location_id FROM taxi_trips GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
SELECT t.* FROM taxi_trips t WHERE t.pu_location_id = (SELECT pu_location_id FROM busiest)
"""


def trips_from_zone(spark: SparkSession, data_dir: str, location_id: int | None = None) -> DataFrame:
    """Trips picked up in ``location_id``; without one, in the zone with the most pickups."""
    trips = _trips(spark, data_dir)
    if location_id is None:
        busiest = (trips.groupBy("pu_location_id").count()
                   .orderBy(F.col("count").desc(), F.col("pu_location_id").asc()).limit(1)
                   .select("pu_location_id").scalar())
        return plan.trips_from_zone(trips, busiest)
    return plan.trips_from_zone(trips, location_id)


# ------------------------------------------------------------------ hours

_HOURLY = """
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue,
       CAST(sum(passenger_count) AS BIGINT) AS sum_passengers,
       count(passenger_count) AS count_rides
"""

HOURLY_METRICS_SQL = f"""
SELECT strftime(pickup_ts, '%H') AS hour, {_HOURLY}
FROM taxi_trips GROUP BY 1
"""


def hourly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, passengers and rides per pickup hour of day, all dates pooled."""
    return plan.hourly_metrics(_trips(spark, data_dir))


BOROUGH_HOURLY_METRICS_SQL = f"""
SELECT z.borough AS pickup_borough, strftime(t.pickup_ts, '%H') AS hour, count(*) AS n_trips,
       CAST(sum(t.total_amount) AS DECIMAL(22,2)) AS revenue,
       CAST(sum(t.passenger_count) AS BIGINT) AS sum_passengers,
       count(t.passenger_count) AS count_rides
FROM taxi_trips t LEFT JOIN taxi_zones z ON z.location_id = t.pu_location_id
GROUP BY 1, 2
"""


def borough_hourly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, revenue, passengers and rides per pickup borough and hour of day."""
    return plan.borough_hourly_metrics(_trips(spark, data_dir), _zones(spark, data_dir))


PEAK_HOUR_SQL = f"""
WITH h AS (SELECT strftime(pickup_ts, '%H') AS hour, count(passenger_count) AS count_rides
           FROM taxi_trips GROUP BY 1)
SELECT hour, hour || ':00' AS hour_label, count_rides FROM h
WHERE count_rides > 0 ORDER BY count_rides DESC, hour LIMIT 1
"""


def peak_hour(spark: SparkSession, data_dir: str, ties: str = "first") -> DataFrame:
    """The pickup hour of day with most rides."""
    return plan.peak_hour(_trips(spark, data_dir), ties)


HOURLY_METRICS_BY_DAY_SQL = f"""
SELECT CAST(pickup_ts AS DATE) AS pickup_date, strftime(pickup_ts, '%H') AS hour, {_HOURLY}
FROM taxi_trips GROUP BY 1, 2
"""


def hourly_metrics_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, passengers and rides per pickup date and hour."""
    return plan.hourly_metrics_by_day(_trips(spark, data_dir))


PEAK_HOUR_BY_ZONE_SQL = """
WITH h AS (SELECT pu_location_id, strftime(pickup_ts, '%H') AS hour, count(passenger_count) AS count_rides
           FROM taxi_trips GROUP BY 1, 2),
     r AS (SELECT *, row_number() OVER (PARTITION BY pu_location_id ORDER BY count_rides DESC, hour) AS rn
           FROM h WHERE count_rides > 0)
SELECT pu_location_id, hour, count_rides FROM r WHERE rn = 1
"""


def peak_hour_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup zone, the hour of day with most rides."""
    return plan.peak_hour_by_zone(_trips(spark, data_dir))


OD_FLOWS_SQL = """
SELECT pu_location_id, do_location_id, count(*) AS n_trips,
       CAST(sum(passenger_count) AS BIGINT) AS total_passengers,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue
FROM taxi_trips GROUP BY 1, 2
"""


def od_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, passengers and revenue per pickup/drop-off zone pair."""
    return plan.od_flows(_trips(spark, data_dir))


REVENUE_COMPONENTS_BY_HOUR_SQL = """
SELECT strftime(pickup_ts, '%H') AS hour, payment_type, count(*) AS n_trips,
       CAST(sum(fare_amount) AS DECIMAL(22,2)) AS fare_amount, CAST(sum(extra) AS DECIMAL(22,2)) AS extra,
       CAST(sum(mta_tax) AS DECIMAL(22,2)) AS mta_tax, CAST(sum(tip_amount) AS DECIMAL(22,2)) AS tip_amount,
       CAST(sum(tolls_amount) AS DECIMAL(22,2)) AS tolls_amount,
       CAST(sum(improvement_surcharge) AS DECIMAL(22,2)) AS improvement_surcharge,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_amount
FROM taxi_trips GROUP BY 1, 2
"""


def revenue_components_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare, extra, tax, tip, tolls, surcharge and total sums per pickup hour and payment type."""
    return plan.revenue_components_by_hour(_trips(spark, data_dir))


TRIP_SPEED_OUTLIERS_SQL = """
WITH t AS (SELECT pu_location_id, strftime(pickup_ts, '%H') AS hour, trip_distance,
                  (epoch_us(dropoff_ts) - epoch_us(pickup_ts)) / 1000000.0 AS seconds
           FROM taxi_trips)
SELECT pu_location_id, hour, count(*) AS n_trips,
       count(*) FILTER (WHERE seconds <= 0) AS n_non_positive_duration,
       count(*) FILTER (WHERE seconds > 0 AND trip_distance / (seconds / 3600.0) > 100.0) AS n_too_fast
FROM t GROUP BY 1, 2
"""


def trip_speed_outliers(spark: SparkSession, data_dir: str, max_mph: float = 100.0) -> DataFrame:
    """Per pickup zone and hour: trips with a non-positive duration or an implausible speed."""
    return plan.trip_speed_outliers(_trips(spark, data_dir), max_mph)


# ------------------------------------------------------------------ distance

# Non-NULL distances numbered in ascending order; the value at rank ceil(p * n).
_RANKED_DISTANCE = """
WITH v AS (SELECT trip_distance AS x,
                  row_number() OVER (ORDER BY trip_distance) AS r,
                  count(*) OVER () AS n
           FROM taxi_trips WHERE trip_distance IS NOT NULL)
"""

DISTANCE_PERCENTILE_SQL = _RANKED_DISTANCE + """
SELECT CAST(0.9 AS DOUBLE) AS p,
       (SELECT x FROM v WHERE r = (n * 9 + 9) // 10) AS threshold,
       (SELECT count(trip_distance) FROM taxi_trips) AS n_values
"""


def distance_percentile(spark: SparkSession, data_dir: str, p: float = plan.DEFAULT_P) -> DataFrame:
    """The observed trip distance at a percentile (default the 90th), the long/short threshold."""
    return plan.distance_percentile(_trips(spark, data_dir), p)


DISTANCE_PERCENTILE_CURVE_SQL = _RANKED_DISTANCE + """
, grid AS (SELECT CAST(i AS INTEGER) AS position, (820 + 7 * i) / 1000 AS p, 820 + 7 * i AS permille
           FROM range(26) t(i))
SELECT g.position, g.p, printf('%.1f', g.permille / 10.0) || '%' AS percent_label, v.x AS distance
FROM grid g JOIN v ON v.r = (v.n * g.permille + 999) // 1000
"""


def distance_percentile_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip distance at the 26 upper percentiles from 82% to 99.5%, with labels."""
    return plan.distance_percentile_curve(_trips(spark, data_dir))


DISTANCE_SUMMARY_SQL = _RANKED_DISTANCE + """
SELECT count(trip_distance) AS n_values,
       count(*) FILTER (WHERE trip_distance IS NULL) AS n_null,
       avg(trip_distance) AS mean_distance,
       (SELECT x FROM v WHERE r = (n + 1) // 2) AS median_distance
FROM taxi_trips
"""


def distance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, NULL count, mean and median of trip distance."""
    return plan.distance_summary(_trips(spark, data_dir))


_THRESHOLD = _RANKED_DISTANCE + """
, thr AS (SELECT x AS t FROM v WHERE r = (n * 9 + 9) // 10),
  seg AS (SELECT taxi_trips.*, CASE WHEN trip_distance < (SELECT t FROM thr) THEN 'short' ELSE 'long' END AS segment,
                 strftime(pickup_ts, '%H') AS hour
          FROM taxi_trips)
"""

DISTANCE_SEGMENTS_SQL = _THRESHOLD + """
SELECT * EXCLUDE (hour) FROM seg
"""


def distance_segments(spark: SparkSession, data_dir: str, p: float = plan.DEFAULT_P) -> DataFrame:
    """Every trip labelled long or short against the table's own distance percentile."""
    return plan.distance_segments(_trips(spark, data_dir), p)


SEGMENT_HOURLY_METRICS_SQL = _THRESHOLD + f"""
, agg AS (SELECT segment, hour, {_HOURLY} FROM seg GROUP BY 1, 2)
SELECT *, CAST(row_number() OVER (ORDER BY segment, revenue DESC NULLS LAST, sum_passengers DESC NULLS LAST,
                                           count_rides DESC NULLS LAST, hour) AS INTEGER) AS position
FROM agg
"""


def segment_hourly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, passengers and rides per distance segment and hour, numbered in ranking order."""
    return plan.segment_hourly_metrics(_trips(spark, data_dir))


PEAK_HOUR_BY_SEGMENT_SQL = _THRESHOLD + """
, agg AS (SELECT segment, hour, count(passenger_count) AS count_rides FROM seg GROUP BY 1, 2),
  r AS (SELECT *, row_number() OVER (PARTITION BY segment ORDER BY count_rides DESC, hour) AS rn
        FROM agg WHERE count_rides > 0)
SELECT segment, hour, count_rides FROM r WHERE rn = 1
"""


def peak_hour_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pickup hour with most rides for long trips and for short trips."""
    return plan.peak_hour_by_segment(_trips(spark, data_dir))


PAYMENT_COUNTS_BY_SEGMENT_SQL = _THRESHOLD + """
SELECT segment, payment_type, count(*) AS n_trips FROM seg WHERE payment_type IS NOT NULL GROUP BY 1, 2
"""


def payment_counts_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per payment type within each distance segment."""
    return plan.payment_counts_by_segment(_trips(spark, data_dir))


TOP_PAYMENT_BY_SEGMENT_SQL = _THRESHOLD + """
, c AS (SELECT segment, payment_type, count(*) AS n_trips FROM seg WHERE payment_type IS NOT NULL GROUP BY 1, 2),
  r AS (SELECT *, row_number() OVER (PARTITION BY segment ORDER BY n_trips DESC, payment_type) AS rn FROM c)
SELECT segment, payment_type, n_trips FROM r WHERE rn = 1
"""


def top_payment_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most frequent payment type for long trips and for short trips."""
    return plan.top_payment_by_segment(_trips(spark, data_dir))


PAYMENT_SHARE_BY_SEGMENT_SQL = _THRESHOLD + """
, c AS (SELECT segment, payment_type, count(*) AS n_trips FROM seg WHERE payment_type IS NOT NULL GROUP BY 1, 2)
SELECT segment, payment_type, n_trips, n_trips / sum(n_trips) OVER (PARTITION BY segment) AS share FROM c
"""


def payment_share_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each payment type's share of its distance segment's trips."""
    return plan.payment_share_by_segment(_trips(spark, data_dir))


SEGMENT_SUMMARY_SQL = _THRESHOLD + """
SELECT segment, count(*) AS n_trips, count(passenger_count) AS count_rides,
       CAST(sum(passenger_count) AS BIGINT) AS sum_passengers,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue,
       avg(trip_distance) AS mean_distance, min(trip_distance) AS min_distance, max(trip_distance) AS max_distance
FROM seg GROUP BY 1
"""


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, rides, passengers, revenue and distance range of each distance segment."""
    return plan.segment_summary(_trips(spark, data_dir))


FARE_PERCENTILES_BY_HOUR_SQL = """
WITH v AS (SELECT strftime(pickup_ts, '%H') AS hour, CAST(total_amount AS DOUBLE) AS x,
                  row_number() OVER (PARTITION BY strftime(pickup_ts, '%H') ORDER BY total_amount) AS r,
                  count(*) OVER (PARTITION BY strftime(pickup_ts, '%H')) AS n
           FROM taxi_trips)
SELECT hour, max(n) AS n_trips,
       max(x) FILTER (WHERE r = (n + 1) // 2) AS p50_total,
       max(x) FILTER (WHERE r = (n * 9 + 9) // 10) AS p90_total
FROM v GROUP BY hour
"""


def fare_percentiles_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th percentile of the trip total per pickup hour."""
    return plan.fare_percentiles_by_hour(_trips(spark, data_dir))


# Each recursion step is one round: assign with the current centers, compare with the
# assignment of the round before, move the centers to their groups' means.
DISTANCE_TWO_MEANS_SQL = """
WITH RECURSIVE v AS (SELECT trip_distance AS x FROM taxi_trips WHERE trip_distance IS NOT NULL),
it AS (
  SELECT 0 AS r, min(x) AS cs, max(x) AS cl, CAST(NULL AS DOUBLE) AS us, CAST(NULL AS DOUBLE) AS ul,
         CAST(0 AS BIGINT) AS ns, CAST(0 AS BIGINT) AS nl, false AS done
  FROM v
  UNION ALL
  SELECT it.r + 1,
         coalesce(avg(v.x) FILTER (WHERE abs(v.x - it.cs) <= abs(v.x - it.cl)), it.cs),
         coalesce(avg(v.x) FILTER (WHERE abs(v.x - it.cs) > abs(v.x - it.cl)), it.cl),
         it.cs, it.cl,
         count(*) FILTER (WHERE abs(v.x - it.cs) <= abs(v.x - it.cl)),
         count(*) FILTER (WHERE abs(v.x - it.cs) > abs(v.x - it.cl)),
         count(*) FILTER (WHERE (abs(v.x - it.cs) <= abs(v.x - it.cl))
                                IS DISTINCT FROM (abs(v.x - it.us) <= abs(v.x - it.ul))) = 0
           OR it.r + 1 >= 100
  FROM it, v WHERE NOT it.done
  GROUP BY it.r, it.cs, it.cl, it.us, it.ul
)
SELECT cs AS short_center, cl AS long_center, (cs + cl) / 2 AS threshold, ns AS n_short, nl AS n_long,
       CAST(r AS INTEGER) AS rounds
FROM it WHERE done
"""


def distance_two_means(spark: SparkSession, data_dir: str, max_rounds: int = 100) -> DataFrame:
    """Two groups of trip distance found by iterated two-means, a data-driven threshold."""
    return two_means(_trips(spark, data_dir), "trip_distance", max_rounds)


TAXI_QUESTIONS_SQL = _THRESHOLD + """
, pu AS (SELECT pu_location_id AS location_id, sum(passenger_count) AS s FROM taxi_trips GROUP BY 1),
  dr AS (SELECT do_location_id AS location_id, sum(passenger_count) AS s FROM taxi_trips GROUP BY 1),
  tot AS (SELECT location_id, CAST(coalesce(pu.s, 0) + coalesce(dr.s, 0) AS BIGINT) AS total
          FROM pu JOIN dr USING (location_id)),
  bz AS (SELECT 'busiest_zone' AS question, CAST(NULL AS VARCHAR) AS segment, t.location_id, z.zone AS answer,
                t.total AS value
         FROM tot t LEFT JOIN taxi_zones z ON z.location_id = t.location_id
         ORDER BY t.total DESC, t.location_id LIMIT 1),
  ph AS (SELECT 'peak_hour', CAST(NULL AS VARCHAR), CAST(NULL AS INTEGER), hour || ':00', count(passenger_count) AS c
         FROM seg GROUP BY hour HAVING count(passenger_count) > 0 ORDER BY c DESC, hour LIMIT 1),
  sh AS (SELECT segment, hour, count(passenger_count) AS c,
                row_number() OVER (PARTITION BY segment ORDER BY count(passenger_count) DESC, hour) AS rn
         FROM seg GROUP BY 1, 2 HAVING count(passenger_count) > 0),
  sp AS (SELECT segment, payment_type, count(*) AS c,
                row_number() OVER (PARTITION BY segment ORDER BY count(*) DESC, payment_type) AS rn
         FROM seg WHERE payment_type IS NOT NULL GROUP BY 1, 2)
SELECT * FROM bz
UNION ALL SELECT * FROM ph
UNION ALL SELECT 'segment_peak_hour', segment, CAST(NULL AS INTEGER), hour || ':00', c FROM sh WHERE rn = 1
UNION ALL SELECT 'segment_payment_type', segment, CAST(NULL AS INTEGER), CAST(payment_type AS VARCHAR), c
          FROM sp WHERE rn = 1
"""


def taxi_questions(spark: SparkSession, data_dir: str, p: float = plan.DEFAULT_P) -> DataFrame:
    """The whole trip report: busiest zone, peak hour, and per segment its peak hour and payment type."""
    return plan.taxi_questions(_trips(spark, data_dir), _zones(spark, data_dir), p)


TRIP_VALIDATION_SQL = """
WITH g AS (SELECT *, count(*) AS copies FROM taxi_trips GROUP BY ALL),
     f AS (SELECT g.*, g.passenger_count IS NULL AS f_pc, g.trip_distance IS NULL AS f_td,
                  coalesce(g.dropoff_ts < g.pickup_ts, false) AS f_dp,
                  coalesce(g.pickup_ts < TIMESTAMP '2018-01-01' OR g.pickup_ts >= TIMESTAMP '2018-02-01', false) AS f_sp,
                  coalesce(g.total_amount < 0, false) AS f_nt,
                  (g.pu_location_id NOT IN (SELECT location_id FROM taxi_zones)
                   OR g.do_location_id NOT IN (SELECT location_id FROM taxi_zones)) AS f_uz
           FROM g),
     t AS (SELECT sum(copies - 1) AS repeated_row,
                  sum(CASE WHEN f_pc THEN copies ELSE 0 END) AS null_passenger_count,
                  sum(CASE WHEN f_td THEN copies ELSE 0 END) AS null_trip_distance,
                  sum(CASE WHEN f_dp THEN copies ELSE 0 END) AS dropoff_before_pickup,
                  sum(CASE WHEN f_sp THEN copies ELSE 0 END) AS pickup_outside_span,
                  sum(CASE WHEN f_nt THEN copies ELSE 0 END) AS negative_total,
                  sum(CASE WHEN coalesce(f_uz, true) THEN copies ELSE 0 END) AS unknown_zone,
                  sum(copies) AS rows FROM f)
SELECT "check", CAST(n_rows AS BIGINT) AS n_rows
FROM t UNPIVOT (n_rows FOR "check" IN (repeated_row, null_passenger_count, null_trip_distance,
                                       dropoff_before_pickup, pickup_outside_span, negative_total,
                                       unknown_zone, rows))
"""


def trip_validation(spark: SparkSession, data_dir: str, span_start: str = "2018-01-01",
                    span_end: str = "2018-02-01") -> DataFrame:
    """Rows failing each basic check; the failing rows are quarantined with their check names."""
    trips, quarantine = _trips(spark, data_dir), job_dir(spark, "quarantine/taxi_trips", data_dir)
    # Stored, the hashes have a known size, so a few are sent to the trips instead of shuffling every trip.
    repeated = replace_table(plan.repeated_hashes(trips), job_dir(spark, "repeated-trips", data_dir))
    write_quarantine(plan.failing_trips(trips, _zones(spark, data_dir), repeated, span_start, span_end), quarantine)
    # A later run replaces the quarantine, so the counts are kept apart from it.
    return plan.failure_counts(trips, spark.read.parquet(quarantine)).checkpoint()


def zone_demand_forecast(spark: SparkSession, data_dir: str, start: str = "2018-01-25", days: int = 7) -> DataFrame:
    """Expected and actual rides per pickup zone, day and hour of the week from ``start``."""
    return plan.zone_demand_forecast(_trips(spark, data_dir), _zones(spark, data_dir), start, days)


# ------------------------------------------------------------------ monitoring

UNUSUAL_ZONE_HOURS_SQL = """
WITH z AS (SELECT location_id FROM taxi_zones UNION SELECT pu_location_id FROM taxi_trips),
     grid AS (SELECT location_id, CAST(d AS DATE) AS pickup_date, lpad(CAST(h AS VARCHAR), 2, '0') AS hour
              FROM z, range(DATE '2018-01-01', DATE '2018-02-01', INTERVAL 1 DAY) r(d), range(24) q(h)),
     c AS (SELECT pu_location_id, CAST(pickup_ts AS DATE) AS d, strftime(pickup_ts, '%H') AS h, count(passenger_count) AS n
           FROM taxi_trips GROUP BY ALL),
     r AS (SELECT grid.*, coalesce(n, 0) AS rides FROM grid
           LEFT JOIN c ON pu_location_id = location_id AND d = pickup_date AND h = hour),
     u AS (SELECT *, median(rides) OVER (PARTITION BY location_id, hour, dayofweek(pickup_date)) AS usual_rides FROM r),
     s AS (SELECT *, median(abs(rides - usual_rides)) OVER (PARTITION BY location_id, hour) AS spread FROM u)
SELECT location_id, pickup_date, hour, rides, usual_rides, spread FROM s
WHERE abs(rides - usual_rides) > 5 * greatest(spread, 1)
"""


def unusual_zone_hours(spark: SparkSession, data_dir: str, start: str = "2018-01-01", end: str = "2018-02-01",
                       factor: float = 5.0) -> DataFrame:
    """Pickup zones and hours with far more or far fewer rides than usual for that hour and day of the week."""
    return plan.unusual_zone_hours(_trips(spark, data_dir), _zones(spark, data_dir), start, end, factor)


TAXIS_ON_THE_ROAD_SQL = """
WITH t AS (SELECT pickup_ts AS a, dropoff_ts AS b FROM taxi_trips WHERE dropoff_ts > pickup_ts),
     th AS (SELECT a, b, unnest(generate_series(date_trunc('hour', a), b - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS h FROM t),
     means AS (SELECT h, sum(epoch_us(least(b, h + INTERVAL 1 HOUR)) - epoch_us(greatest(a, h))) / 3.6e9 AS mean_taxis FROM th GROUP BY h),
     moments AS (SELECT DISTINCT h, greatest(a, h) AS m FROM th),
     levels AS (SELECT moments.h, m, count(*) AS taxis FROM moments JOIN th ON th.h = moments.h AND a <= m AND m < b GROUP BY ALL)
SELECT h AS hour_start, max(taxis) AS peak_taxis, any_value(mean_taxis) AS mean_taxis FROM levels JOIN means USING (h) GROUP BY h
"""


def taxis_on_the_road(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many taxis carry passengers at the same time in each hour, at the peak and on average."""
    return plan.taxis_on_the_road(_trips(spark, data_dir))


def distance_threshold_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th percentile of trip distance for the day, week and four weeks up to each date, from stored summaries."""
    stored = replace_table(plan.distance_summaries(_trips(spark, data_dir)), job_dir(spark, "distance-summaries", data_dir))
    return plan.distance_threshold_by_period(stored)
