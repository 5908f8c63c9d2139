"""Operational marts over the current state: fleet, load factor, punctuality,
revenue, baggage and satisfaction.

Child tables are aggregated to their join key before they are joined
(bookings per flight, payments and bags per booking), so every shuffle carries
partial aggregates rather than raw rows. Master-data joins are left to AQE,
which broadcasts them once their measured size is below the threshold.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.plans.state import Dataset

MONEY = "decimal(38,6)"


def _money_sum(cond: Column, amount: str = "amount") -> Column:
    return F.round(F.coalesce(F.sum(F.when(cond, F.col(amount).cast(MONEY))), F.lit(0).cast(MONEY)), 2) \
        .cast("double")


def _share(num: Column, den: Column) -> Column:
    return F.when(den > 0, num / den)


CATEGORICAL = {
    "flights": ["status", "cancellation_reason"],
    "bookings": ["cabin_class", "booking_status"],
    "customers": ["loyalty_tier"],
    "payments": ["method", "status"],
    "baggage": ["status"],
}


def value_frequencies(data: Dataset) -> DataFrame:
    parts = []
    for entity, cols in CATEGORICAL.items():
        pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in cols]))
        parts.append(data.current(entity).select(F.lit(entity).alias("entity"), pairs.alias("p"))
                     .select("entity", "p.column", "p.value"))
    counts = reduce(DataFrame.unionByName, parts).groupBy("entity", "column", "value") \
        .agg(F.count(F.lit(1)).alias("rows"))
    # The aggregate has one row per distinct value: small enough for a per-column window.
    w = Window.partitionBy("entity", "column").orderBy(F.col("rows").desc(), F.col("value").asc_nulls_last())
    return counts.withColumn("rank", F.row_number().over(w).cast("int"))


def value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency of each value of the main categorical columns, most frequent first."""
    return value_frequencies(Dataset(spark, folder))


def active_fleet(data: Dataset) -> DataFrame:
    return data.current("aircraft").where(F.col("status") != "retired")


def fleet_by_airline(spark: SparkSession, folder: str) -> DataFrame:
    """Each airline's aircraft that are not retired, with the fleet size."""
    fleet = active_fleet(Dataset(spark, folder))
    # Fleets are master data: bounded by the number of aircraft an airline owns.
    return fleet.groupBy("airline_id").agg(F.sort_array(F.collect_set("aircraft_id")).alias("aircraft_ids"),
                                           F.countDistinct("aircraft_id").alias("fleet_size"))


def bookings_per_flight(data: Dataset) -> DataFrame:
    return data.current("bookings").groupBy("flight_id").agg(F.count(F.lit(1)).alias("bookings"))


def flight_loads(data: Dataset) -> DataFrame:
    """Current flights with booking count (0 when none) and aircraft capacity (null if unknown)."""
    flights = data.current("flights")
    aircraft = data.current("aircraft").select("aircraft_id", "capacity")
    return (flights.join(bookings_per_flight(data), "flight_id", "left")
            .join(aircraft, "aircraft_id", "left")
            .withColumn("bookings", F.coalesce("bookings", F.lit(0)).cast("bigint")))


def load_factor_by_flight(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings in any status divided by seats, per flight; overbooking kept."""
    loads = flight_loads(Dataset(spark, folder))
    return loads.select("flight_id", "bookings", "capacity",
                        F.when(F.col("capacity") > 0, F.col("bookings") / F.col("capacity")).alias("load_factor"))


def _month(ts: str) -> Column:
    return F.trunc(F.to_date(ts), "month")


def load_factor_by_route_month(spark: SparkSession, folder: str) -> DataFrame:
    """Load factor per route and departure month, as a ratio of sums."""
    loads = flight_loads(Dataset(spark, folder)).withColumn("month", _month("scheduled_departure_ts"))
    known = F.col("capacity").isNotNull()
    agg = loads.groupBy("route_id", "month").agg(
        F.count(F.lit(1)).alias("flights"),
        F.sum("bookings").cast("bigint").alias("bookings"),
        F.sum(F.when(known, F.col("capacity"))).cast("bigint").alias("seats"),
        F.sum(F.when(known, F.col("bookings"))).alias("_known_bookings"))
    return agg.select("route_id", "month", "flights", "bookings", "seats",
                      F.when(F.col("seats") > 0, F.col("_known_bookings") / F.col("seats")).alias("load_factor"))


def on_time_performance(spark: SparkSession, folder: str) -> DataFrame:
    """On-time, delayed, cancelled and diverted shares and mean delay per airline and month."""
    flights = Dataset(spark, folder).current("flights").withColumn("month", _month("scheduled_departure_ts"))
    n = F.count(F.lit(1))
    s = F.col("status")
    return flights.groupBy("airline_id", "month").agg(
        n.alias("flights"),
        (F.count_if(s == "arrived") / n).alias("on_time_share"),
        (F.count_if(s == "delayed") / n).alias("delayed_share"),
        (F.count_if(s == "cancelled") / n).alias("cancelled_share"),
        (F.count_if(s == "diverted") / n).alias("diverted_share"),
        F.avg(F.when(s != "cancelled", F.col("delay_minutes"))).alias("mean_delay_min"))


def cancellations_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    """Cancelled flights per airline and reason, with the reason's share of the airline."""
    cancelled = Dataset(spark, folder).current("flights").where(F.col("status") == "cancelled")
    agg = cancelled.groupBy("airline_id", F.col("cancellation_reason").alias("reason")) \
        .agg(F.count(F.lit(1)).alias("cancelled"))
    total = F.sum("cancelled").over(Window.partitionBy("airline_id"))
    return agg.withColumn("share", F.col("cancelled") / total)


def payments_with_cabin(data: Dataset) -> DataFrame:
    bookings = data.current("bookings").select("booking_id", "cabin_class", "flight_id")
    return data.current("payments").join(bookings, "booking_id", "left")


def revenue_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings and amounts by payment status per cabin and currency, with success rate."""
    pays = payments_with_cabin(Dataset(spark, folder))
    s = F.col("status")
    captured, pending, failed = (F.count_if(s == v) for v in ("captured", "pending", "failed"))
    return pays.groupBy("cabin_class", "currency").agg(
        F.countDistinct("booking_id").alias("bookings"),
        F.count(F.lit(1)).alias("payments"),
        _money_sum(s == "captured").alias("captured_amount"),
        _money_sum(s == "refunded").alias("refunded_amount"),
        _money_sum(s == "pending").alias("pending_amount"),
        _money_sum(s == "failed").alias("failed_amount"),
        _share(captured, captured + pending + failed).alias("success_rate"))


BAG_ELIGIBLE = ("confirmed", "checked_in", "no_show")


def bags_per_booking(data: Dataset) -> DataFrame:
    bags = data.current("baggage")
    return bags.groupBy("booking_id").agg(
        F.count(F.lit(1)).alias("bags"),
        F.sum("piece_count").alias("pieces"),
        F.sum(F.col("weight_kg").cast(MONEY)).alias("weight"),
        F.count_if(F.col("status") == "delayed").alias("delayed"),
        F.count_if(F.col("status") == "lost").alias("lost"))


def baggage_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Baggage uptake and outcomes per cabin over bookings that may carry bags."""
    data = Dataset(spark, folder)
    eligible = data.current("bookings").where(F.col("booking_status").isin(*BAG_ELIGIBLE)) \
        .select("booking_id", "cabin_class")
    joined = eligible.join(bags_per_booking(data), "booking_id", "left")
    bags = F.coalesce(F.sum("bags"), F.lit(0))
    return joined.groupBy("cabin_class").agg(
        F.count(F.lit(1)).alias("eligible_bookings"),
        F.count_if(F.col("bags") > 0).alias("bagged_bookings"),
        (F.count_if(F.col("bags") > 0) / F.count(F.lit(1))).alias("bag_share"),
        bags.cast("bigint").alias("bags"),
        F.coalesce(F.sum("pieces"), F.lit(0)).cast("bigint").alias("pieces"),
        F.round(F.coalesce(F.sum("weight"), F.lit(0)), 1).cast("double").alias("weight_kg"),
        _share(F.sum("delayed"), bags).alias("delayed_share"),
        _share(F.sum("lost"), bags).alias("lost_share"))


FEEDBACK_ELIGIBLE = ("confirmed", "checked_in")


def eligible_for_feedback(data: Dataset) -> DataFrame:
    bookings = data.current("bookings").where(F.col("booking_status").isin(*FEEDBACK_ELIGIBLE))
    flights = data.current("flights").where(F.col("status") != "cancelled").select(
        "flight_id", F.coalesce("actual_arrival_ts", "scheduled_arrival_ts").alias("arrival_ts"),
        "delay_minutes")
    responded = data.current("customer_feedback").select("booking_id").distinct() \
        .withColumn("responded", F.lit(True))
    return (bookings.join(flights, "flight_id", "inner").join(responded, "booking_id", "left")
            .select("booking_id", "customer_id", "flight_id", "arrival_ts", "delay_minutes",
                    F.coalesce("responded", F.lit(False)).alias("responded")))


def feedback_eligible(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings that may give feedback, with arrival time, delay and whether they did."""
    return eligible_for_feedback(Dataset(spark, folder))


def delay_band(d: Column) -> Column:
    return (F.when(d < 15, "0-14").when(d < 60, "15-59").when(d < 120, "60-119")
            .when(d < 180, "120-179").otherwise("180+"))


def satisfaction_by_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Response rate, mean rating and mean NPS per capped arrival-delay band."""
    data = Dataset(spark, folder)
    rows = eligible_for_feedback(data).where(F.col("delay_minutes") >= 0) \
        .withColumn("band", delay_band(F.least(F.col("delay_minutes"), F.lit(180))))
    scores = data.current("customer_feedback").groupBy("booking_id").agg(
        F.sum("rating").alias("_rating_sum"), F.sum("nps_score").alias("_nps_sum"),
        F.count(F.lit(1)).alias("_fb_rows"))
    joined = rows.join(scores, "booking_id", "left")
    resp = F.col("responded")
    fb_rows = F.sum(F.when(resp, F.col("_fb_rows")))
    return joined.groupBy("band").agg(
        F.count(F.lit(1)).alias("eligible"),
        F.count_if(resp).alias("responses"),
        (F.count_if(resp) / F.count(F.lit(1))).alias("response_rate"),
        _share(F.sum(F.when(resp, F.col("_rating_sum"))), fb_rows).alias("mean_rating"),
        _share(F.sum(F.when(resp, F.col("_nps_sum"))), fb_rows).alias("mean_nps"))


def delay_rating_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation between a flight's capped delay and its passengers' ratings."""
    data = Dataset(spark, folder)
    flights = data.current("flights").select("flight_id", F.least("delay_minutes", F.lit(180)).alias("x"))
    pairs = data.current("customer_feedback").select("flight_id", F.col("rating").alias("y")) \
        .join(flights, "flight_id", "inner").where(F.col("x").isNotNull() & F.col("y").isNotNull())
    agg = pairs.agg(F.count(F.lit(1)).alias("pairs"), F.corr("x", "y").alias("_r"),
                    F.var_pop("x").alias("_vx"), F.var_pop("y").alias("_vy"),
                    F.avg("x").alias("mean_delay"), F.avg("y").alias("mean_rating"))
    ok = (F.col("pairs") >= 2) & (F.col("_vx") > 0) & (F.col("_vy") > 0)
    return agg.select("pairs", F.when(ok, F.col("_r")).alias("correlation"), "mean_delay", "mean_rating")


def daily_ops(data: Dataset) -> DataFrame:
    bookings = data.current("bookings").select("booking_id", "flight_id")
    captured = data.current("payments").where(F.col("status") == "captured").groupBy("booking_id") \
        .agg(F.sum(F.col("amount").cast(MONEY)).alias("_captured"))
    bags = data.current("baggage").groupBy("booking_id").agg(F.count(F.lit(1)).alias("_bags"))
    per_booking = bookings.join(captured, "booking_id", "left").join(bags, "booking_id", "left")
    per_flight = per_booking.groupBy("flight_id").agg(
        F.count(F.lit(1)).alias("_bookings"), F.sum("_captured").alias("_captured"),
        F.sum("_bags").alias("_bags"))
    ratings = data.current("customer_feedback").groupBy("flight_id").agg(
        F.sum("rating").alias("_rating_sum"), F.count("rating").alias("_ratings"))
    aircraft = data.current("aircraft").select("aircraft_id", "capacity")
    flights = (data.current("flights").withColumn("day", F.to_date("scheduled_departure_ts"))
               .join(per_flight, "flight_id", "left").join(ratings, "flight_id", "left")
               .join(aircraft, "aircraft_id", "left"))
    s = F.col("status")
    n = F.count(F.lit(1))
    known = F.col("capacity").isNotNull()
    seats = F.sum(F.when(known, F.col("capacity")))
    return flights.groupBy("day").agg(
        n.alias("flights"),
        F.count_if(s == "cancelled").alias("cancelled"),
        (F.count_if(s == "arrived") / n).alias("on_time_share"),
        F.avg(F.when(s != "cancelled", F.col("delay_minutes"))).alias("mean_delay_min"),
        F.coalesce(F.sum("_bookings"), F.lit(0)).cast("bigint").alias("bookings"),
        _share(F.coalesce(F.sum(F.when(known, F.col("_bookings"))), F.lit(0)), seats).alias("load_factor"),
        F.round(F.coalesce(F.sum("_captured"), F.lit(0).cast(MONEY)), 2).cast("double").alias("captured_revenue"),
        F.coalesce(F.sum("_bags"), F.lit(0)).cast("bigint").alias("bags"),
        _share(F.sum("_rating_sum"), F.sum("_ratings")).alias("mean_rating"))


def daily_ops_report(spark: SparkSession, folder: str) -> DataFrame:
    """One row per departure day: punctuality, load factor, revenue, bags, satisfaction."""
    return daily_ops(Dataset(spark, folder))


def route_punctuality(spark: SparkSession, folder: str) -> DataFrame:
    """On-time share, mean delay and load factor per route and departure month."""
    loads = flight_loads(Dataset(spark, folder)).withColumn("month", _month("scheduled_departure_ts"))
    n = F.count(F.lit(1))
    s = F.col("status")
    known = F.col("capacity").isNotNull()
    seats = F.sum(F.when(known, F.col("capacity")))
    return loads.groupBy("route_id", "month").agg(
        n.alias("flights"),
        (F.count_if(s == "arrived") / n).alias("on_time_share"),
        (F.count_if(s == "cancelled") / n).alias("cancelled_share"),
        F.avg(F.when(s != "cancelled", F.col("delay_minutes"))).alias("mean_delay_min"),
        _share(F.sum(F.when(known, F.col("bookings"))), seats).alias("load_factor"))
