"""Taxi trip analytics: zone passenger totals, peak hours, distance segments and payment mix.

Trip facts are only ever aggregated or streamed through narrow projections; the zone
dimension is joined by key and left to the planner's size-checked broadcast. Sorting and
numbering happen only on aggregates whose size is bounded by zones, hours or segments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.columns import hour_label, hour_of_day, percent_label
from tidewater.operators.quantiles import rank_value, rank_values
from tidewater.operators.ranking import positions, top_per_group, top_rows

# The location column each role of a trip reads.
ROLE_COLUMNS = {"pickup": "pu_location_id", "dropoff": "do_location_id"}
DEFAULT_P = 0.9
# The 26 upper percentiles, 82% to 99.5% in steps of 0.7%, that justify the threshold.
CURVE_FRACTIONS = [(820 + 7 * i) / 1000 for i in range(26)]


def with_hour(trips: DataFrame) -> DataFrame:
    return trips.withColumn("hour", hour_of_day("pickup_ts"))


def _metrics() -> list[Column]:
    """Revenue (exact decimal), passengers and rides (rows with a passenger count)."""
    return [F.sum("total_amount").alias("revenue"),
            F.sum("passenger_count").cast("long").alias("sum_passengers"),
            F.count("passenger_count").alias("count_rides")]


# ---------------------------------------------------------------- zone passenger totals

def role_rows(trips: DataFrame) -> DataFrame:
    """Each trip once per role: (role, location_id, passenger_count), from one scan."""
    pairs = F.array(*[F.struct(F.lit(role).alias("role"), F.col(column).alias("location_id"))
                      for role, column in ROLE_COLUMNS.items()])
    return (trips.select(F.explode(pairs).alias("r"), "passenger_count")
            .select("r.role", "r.location_id", "passenger_count"))


def passengers_by_location(trips: DataFrame) -> DataFrame:
    """Passenger sum and trip count per role and location id (NULL sum if all counts are NULL)."""
    return (role_rows(trips).groupBy("role", "location_id")
            .agg(F.sum("passenger_count").cast("long").alias("total_passengers"),
                 F.count(F.lit(1)).alias("n_trips")))


def zone_passenger_totals(trips: DataFrame, how: str = "inner") -> DataFrame:
    """Pickup plus drop-off passengers per zone, ranked by the combined total.

    ``how="inner"`` keeps ids seen in both roles; ``"full"`` keeps all, a missing side as 0.
    A trip inside one zone counts twice.
    """
    if how not in ("inner", "full"):
        raise ValueError("how must be 'inner' or 'full'")
    rows = role_rows(trips)
    is_pick = F.col("role") == "pickup"
    per_zone = rows.groupBy("location_id").agg(
        F.coalesce(F.sum(F.when(is_pick, F.col("passenger_count"))), F.lit(0)).cast("long").alias("pickup_passengers"),
        F.coalesce(F.sum(F.when(~is_pick, F.col("passenger_count"))), F.lit(0)).cast("long").alias("dropoff_passengers"),
        F.max(is_pick.cast("int")).alias("_has_pick"),
        F.max((~is_pick).cast("int")).alias("_has_drop"))
    if how == "inner":
        per_zone = per_zone.where((F.col("_has_pick") == 1) & (F.col("_has_drop") == 1))
    per_zone = (per_zone.withColumn("total_passengers", F.col("pickup_passengers") + F.col("dropoff_passengers"))
                .drop("_has_pick", "_has_drop"))
    ranked = positions(per_zone, [F.col("total_passengers").desc(), F.col("location_id").asc()])
    return ranked.select("location_id", "pickup_passengers", "dropoff_passengers", "total_passengers",
                         F.col("position").cast("int").alias("position"))


def _zone_names(zones: DataFrame) -> DataFrame:
    return zones.select("location_id", "zone", "borough")


def top_zones(trips: DataFrame, zones: DataFrame, k: int = 10, how: str = "inner") -> DataFrame:
    """The k zones with most passengers (pickups plus drop-offs), with names as stored."""
    totals = zone_passenger_totals(trips, how).where(F.col("position") <= k)
    return (totals.join(_zone_names(zones), "location_id", "left")
            .select("position", "location_id", "zone", "borough", "total_passengers"))


def busiest_zone(trips: DataFrame, zones: DataFrame, how: str = "inner") -> DataFrame:
    """The zone with most passengers, ties to the lowest id; NULL name for an unknown id."""
    return top_zones(trips, zones, 1, how).select("location_id", "zone", "total_passengers")


def busiest_zone_by_borough(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Per borough, its zone with the largest combined total (ties to the lowest id)."""
    totals = zone_passenger_totals(trips, "inner").select("location_id", "total_passengers")
    named = totals.join(_zone_names(zones), "location_id", "inner")
    best = top_per_group(named, ["borough"], [F.col("total_passengers").desc(), F.col("location_id").asc()])
    return best.select("borough", "location_id", "zone", "total_passengers")


def trips_with_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Every trip with the names and boroughs of both of its zones (NULL when unknown)."""
    pick = zones.select(F.col("location_id").alias("pu_location_id"),
                        F.col("zone").alias("pickup_zone"), F.col("borough").alias("pickup_borough"))
    drop = zones.select(F.col("location_id").alias("do_location_id"),
                        F.col("zone").alias("dropoff_zone"), F.col("borough").alias("dropoff_borough"))
    return (trips.join(pick, "pu_location_id", "left").join(drop, "do_location_id", "left")
            .select(*trips.columns, "pickup_zone", "pickup_borough", "dropoff_zone", "dropoff_borough"))


def trips_from_zone(trips: DataFrame, location_id) -> DataFrame:
    """Trips picked up in one zone; a literal id is pushed down to the Parquet scan."""
    target = location_id if isinstance(location_id, Column) else F.lit(int(location_id))
    return trips.where(F.col("pu_location_id") == target)


# ---------------------------------------------------------------- hours

def borough_hourly_metrics(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips, revenue, passengers and rides per pickup borough and hour (NULL borough for
    unknown zone ids). The zone table is joined by id; the planner broadcasts it when its
    size allows."""
    boroughs = zones.select(F.col("location_id").alias("pu_location_id"), F.col("borough").alias("pickup_borough"))
    return (with_hour(trips.join(boroughs, "pu_location_id", "left"))
            .groupBy("pickup_borough", "hour").agg(F.count(F.lit(1)).alias("n_trips"), *_metrics()))


def hourly_metrics(trips: DataFrame) -> DataFrame:
    """Revenue, passengers and rides per pickup hour of day, pooled over all dates."""
    return with_hour(trips).groupBy("hour").agg(*_metrics())


def hourly_metrics_by_day(trips: DataFrame) -> DataFrame:
    """The same per pickup calendar date and hour."""
    return (with_hour(trips).withColumn("pickup_date", F.to_date("pickup_ts"))
            .groupBy("pickup_date", "hour").agg(*_metrics()))


def _peak_order() -> list[Column]:
    return [F.col("count_rides").desc(), F.col("hour").asc()]


def peak_hour(trips: DataFrame, ties: str = "first") -> DataFrame:
    """The pickup hour with most rides; ``ties="all"`` keeps every hour sharing the maximum."""
    hours = hourly_metrics(trips).where(F.col("count_rides") > 0)
    if ties == "first":
        chosen = top_rows(hours, _peak_order(), 1)
    elif ties == "all":
        chosen = hours.where(F.col("count_rides") == hours.agg(F.max("count_rides")).scalar())
    else:
        raise ValueError("ties must be 'first' or 'all'")
    return chosen.select("hour", hour_label("hour").alias("hour_label"), "count_rides")


def peak_hour_by_zone(trips: DataFrame) -> DataFrame:
    """Per pickup zone, the hour with most rides (ties to the lowest hour)."""
    per = (with_hour(trips).groupBy("pu_location_id", "hour")
           .agg(F.count("passenger_count").alias("count_rides")).where(F.col("count_rides") > 0))
    return top_per_group(per, ["pu_location_id"], _peak_order()).select("pu_location_id", "hour", "count_rides")


def od_flows(trips: DataFrame) -> DataFrame:
    """Trips, passengers and revenue per (pickup zone, drop-off zone) pair."""
    return trips.groupBy("pu_location_id", "do_location_id").agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.sum("passenger_count").cast("long").alias("total_passengers"),
        F.sum("total_amount").alias("revenue"))


MONEY_COLUMNS = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
                 "total_amount"]


def revenue_components_by_hour(trips: DataFrame) -> DataFrame:
    """Trips and exact sums of every money column per pickup hour and payment type."""
    return with_hour(trips).groupBy("hour", "payment_type").agg(
        F.count(F.lit(1)).alias("n_trips"), *[F.sum(c).alias(c) for c in MONEY_COLUMNS])


def trip_speed_outliers(trips: DataFrame, max_mph: float = 100.0) -> DataFrame:
    """Per pickup zone and hour: trips, and those whose duration is zero or negative or whose
    average speed (distance over duration) exceeds ``max_mph``."""
    seconds = F.timestamp_diff("MICROSECOND", "pickup_ts", "dropoff_ts") / F.lit(1_000_000.0)
    mph = F.col("trip_distance") / (seconds / F.lit(3600.0))
    bad_time = seconds <= 0
    too_fast = (seconds > 0) & (mph > F.lit(float(max_mph)))
    return with_hour(trips).groupBy("pu_location_id", "hour").agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.count_if(bad_time).alias("n_non_positive_duration"),
        F.count_if(too_fast).alias("n_too_fast"))


# ---------------------------------------------------------------- distance

def distance_percentile(trips: DataFrame, p: float = DEFAULT_P) -> DataFrame:
    """The observed trip distance at rank ceil(p*n) of the non-NULL distances (exact)."""
    threshold = rank_value(trips, "trip_distance", p)
    return trips.agg(F.count("trip_distance").alias("n_values")).select(
        F.lit(float(p)).alias("p"), threshold.alias("threshold"), "n_values")


def distance_percentile_curve(trips: DataFrame, fractions=None) -> DataFrame:
    """Trip distance at each of the 26 upper percentiles, with its label, in one pass."""
    fractions = CURVE_FRACTIONS if fractions is None else list(fractions)
    vals = rank_values(trips, "trip_distance", fractions)
    return vals.select(F.col("position").cast("int").alias("position"), "p",
                       percent_label("p").alias("percent_label"), F.col("value").alias("distance"))


def distance_summary(trips: DataFrame) -> DataFrame:
    """Count, NULL count, mean and exact median of the trip distance."""
    median = rank_value(trips, "trip_distance", 0.5)
    return trips.agg(F.count("trip_distance").alias("n_values"),
                     F.count_if(F.col("trip_distance").isNull()).alias("n_null"),
                     F.avg("trip_distance").alias("mean_distance")).withColumn("median_distance", median)


def label_by_threshold(df: DataFrame, value: str, threshold) -> DataFrame:
    """``short`` when strictly below the threshold, otherwise ``long`` (NULL distance included)."""
    t = threshold if isinstance(threshold, Column) else F.lit(threshold)
    return df.withColumn("segment", F.when(F.col(value) < t, "short").otherwise("long"))


def distance_segments(trips: DataFrame, p: float = DEFAULT_P) -> DataFrame:
    """Every trip labelled against the table's own distance percentile, computed once."""
    return label_by_threshold(trips, "trip_distance", rank_value(trips, "trip_distance", p))


def segment_hourly_metrics(trips: DataFrame, p: float = DEFAULT_P, segmented: DataFrame | None = None) -> DataFrame:
    """Revenue, passengers and rides per segment and hour, numbered in ranking order."""
    seg = segmented if segmented is not None else distance_segments(trips, p)
    agg = with_hour(seg).groupBy("segment", "hour").agg(*_metrics())
    order = [F.col("segment").asc(), F.col("revenue").desc_nulls_last(), F.col("sum_passengers").desc_nulls_last(),
             F.col("count_rides").desc_nulls_last(), F.col("hour").asc()]
    return positions(agg, order).withColumn("position", F.col("position").cast("int"))


def peak_hour_by_segment(trips: DataFrame, p: float = DEFAULT_P, segmented: DataFrame | None = None) -> DataFrame:
    """Per segment, its own hour with most rides; a count in the other segment never matters."""
    seg = segmented if segmented is not None else distance_segments(trips, p)
    per = (with_hour(seg).groupBy("segment", "hour")
           .agg(F.count("passenger_count").alias("count_rides")).where(F.col("count_rides") > 0))
    return top_per_group(per, ["segment"], _peak_order()).select("segment", "hour", "count_rides")


def payment_counts_by_segment(trips: DataFrame, p: float = DEFAULT_P, segmented: DataFrame | None = None) -> DataFrame:
    """Trips per non-NULL payment type within each segment."""
    seg = segmented if segmented is not None else distance_segments(trips, p)
    return (seg.where(F.col("payment_type").isNotNull())
            .groupBy("segment", "payment_type").agg(F.count(F.lit(1)).alias("n_trips")))


def top_payment_by_segment(trips: DataFrame, p: float = DEFAULT_P, segmented: DataFrame | None = None) -> DataFrame:
    """The most frequent non-NULL payment type per segment (ties to the lowest type)."""
    counts = payment_counts_by_segment(trips, p, segmented)
    return top_per_group(counts, ["segment"], [F.col("n_trips").desc(), F.col("payment_type").asc()])


def payment_share_by_segment(trips: DataFrame, p: float = DEFAULT_P) -> DataFrame:
    """Each payment type's share of its segment's trips that have a payment type."""
    counts = payment_counts_by_segment(trips, p)
    total = F.sum("n_trips").over(Window.partitionBy("segment"))
    return counts.withColumn("share", F.col("n_trips") / total)


def segment_summary(trips: DataFrame, p: float = DEFAULT_P) -> DataFrame:
    """Size, rides, passengers, revenue and distance range of each segment."""
    seg = distance_segments(trips, p)
    return seg.groupBy("segment").agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.count("passenger_count").alias("count_rides"),
        F.sum("passenger_count").cast("long").alias("sum_passengers"),
        F.sum("total_amount").alias("revenue"),
        F.avg("trip_distance").alias("mean_distance"),
        F.min("trip_distance").alias("min_distance"),
        F.max("trip_distance").alias("max_distance"))


def fare_percentiles_by_hour(trips: DataFrame) -> DataFrame:
    """Exact median and 90th percentile of the trip total per pickup hour."""
    hours = with_hour(trips)
    vals = rank_values(hours, "total_amount", [0.5, 0.9], by=["hour"])
    pct = vals.groupBy("hour").agg(F.max(F.when(F.col("position") == 0, F.col("value"))).alias("p50_total"),
                                   F.max(F.when(F.col("position") == 1, F.col("value"))).alias("p90_total"))
    sizes = hours.groupBy("hour").agg(F.count(F.lit(1)).alias("n_trips"))
    return sizes.join(pct, "hour", "left").select("hour", "n_trips", "p50_total", "p90_total")


# ---------------------------------------------------------------- the whole report

def taxi_questions(trips: DataFrame, zones: DataFrame, p: float = DEFAULT_P) -> DataFrame:
    """All answers of the trip report in one table: question, segment, location_id, answer, value.

    The distance threshold is computed once. Every hour and payment question then comes from
    one small aggregate per (segment, hour, payment type), so the trips are scanned once for
    the zone totals, once for the threshold and once for everything else.
    """
    schema_cols = ["question", "segment", "location_id", "answer", "value"]
    zone = busiest_zone(trips, zones).select(
        F.lit("busiest_zone").alias("question"), F.lit(None).cast("string").alias("segment"),
        F.col("location_id").cast("int"), F.col("zone").alias("answer"),
        F.col("total_passengers").cast("long").alias("value"))
    cells = (with_hour(distance_segments(trips, p)).groupBy("segment", "hour", "payment_type")
             .agg(F.count("passenger_count").alias("rides"), F.count(F.lit(1)).alias("trips")))
    hours = (cells.groupBy("hour").agg(F.sum("rides").alias("count_rides"))
             .where(F.col("count_rides") > 0))
    hour = top_rows(hours, _peak_order(), 1).select(
        F.lit("peak_hour").alias("question"), F.lit(None).cast("string").alias("segment"),
        F.lit(None).cast("int").alias("location_id"), hour_label("hour").alias("answer"),
        F.col("count_rides").alias("value"))
    seg_hours = (cells.groupBy("segment", "hour").agg(F.sum("rides").alias("count_rides"))
                 .where(F.col("count_rides") > 0))
    seg_hour = top_per_group(seg_hours, ["segment"], _peak_order()).select(
        F.lit("segment_peak_hour").alias("question"), "segment", F.lit(None).cast("int").alias("location_id"),
        hour_label("hour").alias("answer"), F.col("count_rides").alias("value"))
    seg_pays = (cells.where(F.col("payment_type").isNotNull()).groupBy("segment", "payment_type")
                .agg(F.sum("trips").alias("n_trips")))
    seg_pay = top_per_group(seg_pays, ["segment"], [F.col("n_trips").desc(), F.col("payment_type").asc()]).select(
        F.lit("segment_payment_type").alias("question"), "segment", F.lit(None).cast("int").alias("location_id"),
        F.col("payment_type").cast("string").alias("answer"), F.col("n_trips").alias("value"))
    return zone.unionByName(hour).unionByName(seg_hour).unionByName(seg_pay).select(*schema_cols)


# ---------------------------------------------------------------- forecast

def zone_demand_forecast(trips: DataFrame, zones: DataFrame, start: str = "2018-01-25", days: int = 7,
                         history_start: str = "2018-01-01", prior_days: float = 14.0) -> DataFrame:
    """Actual and expected rides per pickup zone, day and hour for ``days`` days from ``start``.

    Expected rides are learned from the trips from ``history_start`` until ``start``: the zone's mean for
    the hour, drawn towards its overall level times the city's daily profile as if that had been seen
    for ``prior_days`` days, so quiet zones don't follow single rides; then scaled by how the
    city's rides in that hour differ between weekdays.
    """
    rides = (with_hour(trips).groupBy("pu_location_id", F.to_date("pickup_ts").alias("pickup_date"), "hour")
             .agg(F.count("passenger_count").alias("rides")).withColumnRenamed("pu_location_id", "location_id"))
    first, last = F.lit(start).cast("date"), F.date_add(F.lit(start).cast("date"), days - 1)
    since = F.lit(history_start).cast("date")
    past = rides.where((F.col("pickup_date") >= since) & (F.col("pickup_date") < first))
    n_days = F.datediff(first, since)
    weekday = F.weekday("pickup_date").alias("weekday")
    calendar = (trips.sparkSession.range(1).select(F.explode(F.sequence(since, F.date_sub(first, 1))).alias("pickup_date"))
                .groupBy(weekday).agg(F.count(F.lit(1)).alias("n_weekdays")))
    every = Window.partitionBy(F.lit(1))  # at most 168 rows, one per weekday and hour
    by_hour = Window.partitionBy("hour")
    city = (past.groupBy(weekday, "hour").agg(F.sum("rides").alias("rides")).join(calendar, "weekday")
            .select("weekday", "hour", (F.sum("rides").over(by_hour) / F.sum("rides").over(every)).alias("hour_share"),
                    (F.col("rides") / F.col("n_weekdays") / (F.sum("rides").over(by_hour) / n_days)).alias("weekday_factor")))
    zone_days = past.groupBy("location_id").agg((F.sum("rides") / n_days).alias("per_day"))
    zone_hours = past.groupBy("location_id", "hour").agg(F.sum("rides").alias("seen"))

    ids = zones.select("location_id").union(trips.select("pu_location_id")).where("location_id IS NOT NULL").distinct()
    hours = F.transform(F.sequence(F.lit(0), F.lit(23)), lambda h: F.lpad(h.cast("string"), 2, "0"))
    cells = (ids.withColumn("pickup_date", F.explode(F.sequence(first, last))).withColumn("hour", F.explode(hours))
             .withColumn("weekday", F.weekday("pickup_date")))
    level = ((F.coalesce("seen", F.lit(0)) + F.lit(prior_days) * F.col("per_day") * F.col("hour_share"))
             / (n_days + F.lit(prior_days)))
    return (cells.join(rides, ["location_id", "pickup_date", "hour"], "left").join(city, ["weekday", "hour"], "left")
            .join(zone_days, "location_id", "left").join(zone_hours, ["location_id", "hour"], "left")
            .select("location_id", "pickup_date", "hour", F.coalesce("rides", F.lit(0)).alias("actual_rides"),
                    F.coalesce(level * F.col("weekday_factor"), F.lit(0.0)).alias("forecast_rides")))


# ---------------------------------------------------------------- validation

CHECKS = ["repeated_row", "null_passenger_count", "null_trip_distance", "dropoff_before_pickup",
          "pickup_outside_span", "negative_total", "unknown_zone"]


def trip_checks(trips: DataFrame, zones: DataFrame, span_start: str = "2018-01-01",
                span_end: str = "2018-02-01") -> DataFrame:
    """Every trip with ``failed_checks``, the names of the row checks it fails; no trip is shuffled."""
    ids = zones.select("location_id").distinct()
    known_pu = ids.select(F.col("location_id").alias("pu_location_id"), F.lit(True).alias("_pu_known"))
    known_do = ids.select(F.col("location_id").alias("do_location_id"), F.lit(True).alias("_do_known"))
    start = F.lit(span_start).cast("timestamp_ntz")
    end = F.lit(span_end).cast("timestamp_ntz")
    flags = {
        "null_passenger_count": F.col("passenger_count").isNull(),
        "null_trip_distance": F.col("trip_distance").isNull(),
        "dropoff_before_pickup": F.col("dropoff_ts") < F.col("pickup_ts"),
        "pickup_outside_span": (F.col("pickup_ts") < start) | (F.col("pickup_ts") >= end),
        "negative_total": F.col("total_amount") < 0,
        "unknown_zone": F.col("_pu_known").isNull() | F.col("_do_known").isNull(),
    }
    failed = F.array_compact(F.array(*[F.when(c, F.lit(name)) for name, c in flags.items()]))
    return (trips.join(known_pu, "pu_location_id", "left").join(known_do, "do_location_id", "left")
            .select(*trips.columns, failed.alias("failed_checks")))


def repeated_hashes(trips: DataFrame) -> DataFrame:
    """Hashes (``_hash``) that more than one trip has; trips with others have no identical copy."""
    return (trips.groupBy(F.xxhash64(*trips.columns).alias("_hash")).agg(F.count(F.lit(1)).alias("n"))
            .where("n > 1").select("_hash"))


def failing_trips(trips: DataFrame, zones: DataFrame, repeated: DataFrame, span_start: str = "2018-01-01",
                  span_end: str = "2018-02-01") -> DataFrame:
    """Failing rows with ``failed_checks`` and ``n_rows``, the number of identical rows each stands for.

    ``repeated`` holds the :func:`repeated_hashes` of the trips. If it is stored and small, only failing and
    repeated rows are shuffled. Identical rows are never expanded: a group of copies can be a large share of
    the table.
    """
    rows = (trip_checks(trips, zones, span_start, span_end).withColumn("_hash", F.xxhash64(*trips.columns))
            .join(repeated.withColumn("_repeated", F.lit(True)), "_hash", "left")
            .where((F.size("failed_checks") > 0) | F.col("_repeated"))
            .groupBy(*trips.columns, "failed_checks").agg(F.count(F.lit(1)).alias("copies")))
    first = F.struct("failed_checks", F.lit(1).cast("long").alias("n_rows"))
    later = F.struct(F.array_prepend("failed_checks", F.lit("repeated_row")).alias("failed_checks"),
                     (F.col("copies") - 1).alias("n_rows"))
    failing = F.filter(F.array(first, later), lambda r: (F.size(r["failed_checks"]) > 0) & (r["n_rows"] > 0))
    return rows.select(*trips.columns, F.inline(failing))


def failure_counts(trips: DataFrame, failing: DataFrame) -> DataFrame:
    """Rows that fail each check, from the :func:`failing_trips`, and the number of all rows."""
    found = (failing.select(F.explode("failed_checks").alias("check"), "n_rows")
             .unionByName(trips.agg(F.count(F.lit(1)).alias("n_rows")).withColumn("check", F.lit("rows")))
             .unionByName(trips.sparkSession.createDataFrame([(c, 0) for c in CHECKS], "check string, n_rows long")))
    return found.groupBy("check").agg(F.sum("n_rows").alias("n_rows"))


def trip_validation(trips: DataFrame, zones: DataFrame, span_start: str = "2018-01-01",
                    span_end: str = "2018-02-01") -> tuple[DataFrame, DataFrame]:
    """(rows failing each check, failing rows with the names of the checks they fail).

    A row present k times adds k - 1 to ``repeated_row``; ``rows`` counts all rows. Every
    check appears, with 0 when nothing fails.
    """
    failing = failing_trips(trips, zones, repeated_hashes(trips), span_start, span_end)
    return failure_counts(trips, failing), failing


# ---------------------------------------------------------------- monitoring

def unusual_zone_hours(trips: DataFrame, zones: DataFrame, start: str, end: str, factor: float = 5.0) -> DataFrame:
    """Zones and hours from ``start`` to before ``end`` with far more or fewer rides than usual.

    Usual is the median of the zone's same hours on the same day of the week. A count is unusual if it is off by
    more than ``factor`` times the median deviation of the zone's hour (1 at least). Hours without rides count
    as 0, so an outage shows up. Trips are counted first; the rest works on one row per zone, date and hour.
    """
    day = F.to_date("pickup_ts")
    rides = (with_hour(trips.where((day >= start) & (day < end))).groupBy(F.col("pu_location_id").alias("location_id"),
             day.alias("pickup_date"), "hour").agg(F.count("passenger_count").alias("rides")))
    dates = F.explode(F.sequence(F.lit(start).cast("date"), F.date_sub(F.lit(end).cast("date"), 1)))
    hours = F.explode(F.transform(F.sequence(F.lit(0), F.lit(23)), lambda h: F.lpad(h.cast("string"), 2, "0")))
    counts = (zones.select("location_id").union(trips.select("pu_location_id")).distinct()
              .withColumn("pickup_date", dates).withColumn("hour", hours)
              .join(rides, ["location_id", "pickup_date", "hour"], "left").fillna(0, ["rides"]))
    usual = F.median("rides").over(Window.partitionBy("location_id", "hour", F.weekday("pickup_date")))
    counts = counts.withColumn("usual_rides", usual)
    off = F.abs(F.col("rides") - F.col("usual_rides"))
    spread = F.median(off).over(Window.partitionBy("location_id", "hour"))
    return (counts.withColumn("spread", spread).where(off > factor * F.greatest("spread", F.lit(1.0)))
            .select("location_id", "pickup_date", "hour", "rides", "usual_rides", "spread"))


def taxis_on_the_road(trips: DataFrame) -> DataFrame:
    """Most and mean number of trips under way at the same time, per calendar hour with any.

    Starts and ends are summed up per moment, then per hour. Each hour's own moments are ordered on their own, on
    top of the number of taxis that the hours before left on the road; only one row per hour is ordered as a whole.
    """
    per_hour, epoch = 3_600_000_000, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")

    def at(ts: str, change: int) -> Column:
        return F.struct(F.timestamp_diff("MICROSECOND", epoch, ts).alias("at"), F.lit(change).alias("change"))

    hour = F.floor(F.col("at") / per_hour)
    moments = (trips.where("dropoff_ts > pickup_ts").select(F.inline(F.array(at("pickup_ts", 1), at("dropoff_ts", -1))))
               .groupBy("at").agg(F.sum("change").alias("change")).withColumn("hour", hour))
    in_order = Window.orderBy("hour")
    hours = (moments.groupBy("hour").agg(F.sum("change").alias("change"))
             .withColumn("level", F.sum("change").over(in_order)).withColumn("next", F.lead("hour").over(in_order))
             .withColumn("before", F.col("level") - F.col("change")))
    starts = hours.select((F.col("hour") * per_hour).alias("at"), F.col("before").alias("change"), "hour")
    moments = moments.unionByName(starts).groupBy("hour", "at").agg(F.sum("change").alias("change"))
    own = Window.partitionBy("hour").orderBy("at")
    length = F.coalesce(F.lead("at").over(own), (F.col("hour") + 1) * per_hour) - F.col("at")
    busy = (moments.withColumn("taxis", F.sum("change").over(own)).withColumn("length", length)
            .groupBy("hour").agg(F.max("taxis").alias("peak_taxis"), (F.sum(F.col("taxis") * F.col("length")) / per_hour).alias("mean_taxis")))
    # Hours in which no trip starts or ends, but some go on.
    quiet = (hours.where("level > 0 and next > hour + 1")
             .select(F.explode(F.sequence(F.col("hour") + 1, F.col("next") - 1)).alias("hour"),
                     F.col("level").alias("peak_taxis"), F.col("level").cast("double").alias("mean_taxis")))
    return (busy.unionByName(quiet).where("peak_taxis > 0")
            .select((epoch + F.make_dt_interval(hours=F.col("hour").cast("int"))).alias("hour_start"), "peak_taxis", "mean_taxis"))


def distance_summaries(trips: DataFrame, k: int = 1000) -> DataFrame:
    """Number of distances and a quantile sketch of them per pickup date: a store to answer any period from.

    A KLL sketch of size ``k`` keeps up to k values exactly and answers ranks to about 0.3% beyond, in bounded memory.
    """
    return trips.groupBy(F.to_date("pickup_ts").alias("pickup_date")).agg(
        F.count("trip_distance").alias("n_values"), F.kll_sketch_agg_double("trip_distance", k).alias("distances"))


def distance_threshold_by_period(summaries: DataFrame, windows: tuple[int, ...] = (1, 7, 28), p: float = DEFAULT_P,
                                 k: int = 1000) -> DataFrame:
    """Median and ``p``-quantile of trip distance for the days up to each pickup date, from daily summaries."""
    covered = (summaries.select("*", F.explode(F.lit(list(windows))).alias("window_days"))
               .select("*", F.explode(F.sequence(F.lit(0), F.col("window_days") - 1)).alias("days"))
               .select(F.date_add("pickup_date", F.col("days")).alias("last_date"), "window_days", "n_values", "distances"))
    merged = (covered.join(summaries.select(F.col("pickup_date").alias("last_date")), "last_date", "left_semi")
              .groupBy("last_date", "window_days").agg(F.sum("n_values").alias("n_values"), F.kll_merge_agg_double("distances", k).alias("all")))

    def quantile(q: float) -> Column:
        return F.when(F.col("n_values") > 0, F.kll_sketch_get_quantile_double("all", F.lit(q)))

    return merged.select("last_date", "window_days", "n_values", quantile(0.5).alias("median_distance"), quantile(p).alias("threshold"))
