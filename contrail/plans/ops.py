"""Lookups and derived values: route geometry, booking context, payment
reconciliation, punctuality classes, fare audit, business keys, seats, dense
ids and exact samples."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions import geo, keys
from contrail.operators import rows
from contrail.plans.marts import active_fleet
from contrail.plans.state import Dataset


def enrich_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Routes with great-circle distance, block time and international flag derived from airports."""
    data = Dataset(spark, folder)
    airports = data.current("airports").select("airport_id", "latitude", "longitude", "country")
    o = airports.select(*[F.col(c).alias("o_" + c) for c in airports.columns])
    d = airports.select(*[F.col(c).alias("d_" + c) for c in airports.columns])
    routes = (data.current("routes")
              .join(o, F.col("origin_airport_id") == F.col("o_airport_id"), "left")
              .join(d, F.col("dest_airport_id") == F.col("d_airport_id"), "left"))
    km = geo.haversine_km(F.col("o_latitude"), F.col("o_longitude"), F.col("d_latitude"), F.col("d_longitude"))
    both = F.col("o_airport_id").isNotNull() & F.col("d_airport_id").isNotNull()
    return routes.select(
        "route_id", "airline_id", "origin_airport_id", "dest_airport_id", "distance_km",
        "typical_duration_min", "is_international",
        F.when(both, geo.round_half_even(km, 1)).alias("derived_distance_km"),
        F.when(both, geo.block_minutes(km)).alias("derived_block_min"),
        F.when(both, ~F.col("o_country").eqNullSafe(F.col("d_country"))).alias("derived_international"))


def routes_with_fleet(spark: SparkSession, folder: str) -> DataFrame:
    """Routes whose airline has at least one aircraft that is not retired."""
    data = Dataset(spark, folder)
    fleet = active_fleet(data).groupBy("airline_id").agg(F.countDistinct("aircraft_id").alias("fleet_size"))
    return data.current("routes").join(fleet, "airline_id", "inner") \
        .select("route_id", "airline_id", "origin_airport_id", "dest_airport_id", "fleet_size")


def enrich_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Current bookings with departure, flight status, seat capacity and route distance."""
    data = Dataset(spark, folder)
    flights = data.current("flights").select("flight_id", "scheduled_departure_ts",
                                             F.col("status").alias("flight_status"), "aircraft_id", "route_id")
    aircraft = data.current("aircraft").select("aircraft_id", "capacity")
    routes = data.current("routes").select("route_id", F.col("distance_km").alias("route_distance_km"))
    b = (data.current("bookings").select("booking_id", "flight_id", "booking_status")
         .join(flights, "flight_id", "left").join(aircraft, "aircraft_id", "left").join(routes, "route_id", "left"))
    return b.select("booking_id", "flight_id", "booking_status", "scheduled_departure_ts", "flight_status",
                    "aircraft_id", "capacity", "route_id", "route_distance_km")


def reconcile_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Per booking: payment count, amount band, refund agreement and timing flags."""
    data = Dataset(spark, folder)
    bookings = data.current("bookings").select("booking_id", "fare_amount", "booking_ts", "booking_status",
                                               F.lit(True).alias("_has_booking"))
    pays = data.current("payments").select("booking_id", "amount", "payment_ts", "status")
    fare = F.col("fare_amount")
    per_payment = pays.join(bookings.select("booking_id", "fare_amount", "booking_ts"), "booking_id", "left")
    out_band = (F.col("amount") < 0.98 * fare - 0.01) | (F.col("amount") > 1.06 * fare + 0.01)
    per_booking = per_payment.groupBy("booking_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.max(F.coalesce(out_band, F.lit(False))).alias("_out_band"),
        F.max(F.col("status") == "refunded").alias("_any_refund"),
        F.max(F.coalesce(F.col("payment_ts") <= F.col("booking_ts"), F.lit(False))).alias("_early"))
    both = bookings.join(per_booking, "booking_id", "full_outer")
    missing = F.col("_has_booking").isNull()
    n = F.coalesce(F.col("payments"), F.lit(0)).cast("bigint")
    any_refund = F.coalesce(F.col("_any_refund"), F.lit(False))
    booking_refunded = F.col("booking_status") == "refunded"
    return both.select(
        "booking_id", n.alias("payments"), (n != 1).alias("not_one_payment"),
        F.when(~missing, F.coalesce("_out_band", F.lit(False))).alias("amount_out_of_band"),
        F.when(~missing, (booking_refunded & ~any_refund) | (any_refund & ~booking_refunded)).alias("refund_mismatch"),
        F.when(~missing, F.coalesce("_early", F.lit(False))).alias("paid_not_after_booking"),
        missing.alias("booking_missing"))


def classify_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Punctuality class derived from timestamps, beside the reported status and delay."""
    f = Dataset(spark, folder).current("flights")
    minutes = F.floor((F.unix_micros("actual_arrival_ts") - F.unix_micros("scheduled_arrival_ts")) / 60_000_000)
    # greatest() skips nulls, so a missing arrival must stay null explicitly.
    delay = F.when(F.col("actual_arrival_ts").isNotNull(), F.greatest(minutes, F.lit(0))).cast("bigint")
    s = F.col("status")
    derived_delay = F.when(s == "cancelled", F.lit(0).cast("bigint")).otherwise(delay)
    derived_status = (F.when(s == "cancelled", F.lit("cancelled")).when(s == "diverted", F.lit("diverted"))
                      .when(F.col("actual_arrival_ts").isNull(), F.lit(None).cast("string"))
                      .when(delay >= 15, F.lit("delayed")).otherwise(F.lit("arrived")))
    out = f.select("flight_id", "status", "delay_minutes", derived_status.alias("derived_status"),
                   derived_delay.alias("derived_delay"))
    return out.withColumn("disagrees", ~F.col("derived_status").eqNullSafe(F.col("status"))
                          | ~F.col("derived_delay").eqNullSafe(F.col("delay_minutes")))


# Expected-fare multipliers per cabin, and the fare rule's constants.
CABIN_MULTIPLIER = {"first": 5.2, "business": 3.1, "premium_economy": 1.55, "economy": 1.0}
FARE_PER_KM = 0.11
FARE_FLOOR = 49.0
FARE_BAND = (0.82, 1.35)


def _multiplier(cabin: Column) -> Column:
    expr = None
    for name, m in CABIN_MULTIPLIER.items():
        expr = (F.when(cabin == name, F.lit(m)) if expr is None else expr.when(cabin == name, F.lit(m)))
    return expr


def fare_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Each booking's fare against the expected fare for its distance and cabin."""
    data = Dataset(spark, folder)
    flights = data.current("flights").select("flight_id", "route_id")
    routes = data.current("routes").select("route_id", "distance_km")
    b = (data.current("bookings").select("booking_id", "cabin_class", "fare_amount", "flight_id")
         .join(flights, "flight_id", "left").join(routes, "route_id", "left"))
    base = F.lit(FARE_PER_KM) * F.col("distance_km") * _multiplier(F.col("cabin_class"))
    ratio = F.try_divide(F.col("fare_amount"), base)
    return b.select("booking_id", "cabin_class", "fare_amount", "distance_km",
                    F.when(base.isNotNull(), F.round(F.greatest(F.lit(FARE_FLOOR), base), 2)).alias("expected_fare"),
                    ratio.alias("ratio"),
                    ((ratio < FARE_BAND[0]) | (ratio > FARE_BAND[1])).alias("out_of_band"))


def base36_refs(spark: SparkSession, folder: str) -> DataFrame:
    """Expected six-character record locator of each booking id against the delivered one."""
    b = Dataset(spark, folder).current("bookings")
    expected = keys.base36_ref(F.col("booking_id"))
    return b.select("booking_id", "booking_ref", expected.alias("expected_ref"),
                    F.coalesce(F.trim("booking_ref") == expected, F.lit(False)).alias("matches"))


def format_business_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Standard payment, bag and tail keys derived from ids, against the delivered keys."""
    data = Dataset(spark, folder)
    parts = [
        ("payments", "payment_id", "transaction_ref", keys.payment_ref),
        ("baggage", "baggage_id", "tag_number", keys.bag_tag),
        ("aircraft", "aircraft_id", "tail_number", keys.tail_number),
    ]
    frames = []
    for entity, id_col, actual, rule in parts:
        expected = rule(F.col(id_col))
        frames.append(data.current(entity).select(
            F.lit(entity).alias("entity"), F.col(id_col).alias("id"), expected.alias("expected"),
            F.col(actual).alias("actual"), F.coalesce(F.col(actual) == expected, F.lit(False)).alias("matches")))
    return reduce(DataFrame.unionByName, frames)


# Width of the booking-id ranges that split one flight's bookings across tasks.
ID_BUCKET_WIDTH = 1 << 16


def assign_seats(spark: SparkSession, folder: str) -> DataFrame:
    """Seats in booking-id order within each flight, six per row, against the delivered seat."""
    b = Dataset(spark, folder).current("bookings").select("booking_id", "flight_id", "seat_number")
    ranked = rows.bucketed_ordinal(b, ["flight_id"], ["booking_id"],
                                   [F.floor(F.col("booking_id") / ID_BUCKET_WIDTH)])
    seat = rows.seat_label(F.col("ordinal"))
    return ranked.select("booking_id", "flight_id", "ordinal", seat.alias("assigned_seat"), "seat_number",
                         F.coalesce(F.col("seat_number") == seat, F.lit(False)).alias("matches"))


def assign_dense_ids(spark: SparkSession, folder: str, start: int = 1) -> DataFrame:
    """Gap-free numbers by first delivery date, then booking id.

    Numbers of earlier deliveries hold as long as no late customer makes an older booking valid.
    """
    data = Dataset(spark, folder)
    first_seen = (data.daily("bookings").groupBy("booking_id")
                  .agg(F.min("extract_date").alias("first_seen")))
    current = data.current("bookings").select("booking_id").join(first_seen, "booking_id", "inner")
    ranked = rows.bucketed_ordinal(current, [], ["first_seen", "booking_id"],
                                   [F.col("first_seen"), F.floor(F.col("booking_id") / ID_BUCKET_WIDTH)])
    return ranked.select("booking_id", "first_seen", (F.col("ordinal") + start).alias("dense_id"))


def sample_exact(spark: SparkSession, folder: str, seed: int = 42, name: str = "bookings",
                 frac: float = 0.01) -> DataFrame:
    """Reproducible exact-size sample of current bookings, independent per named stream."""
    b = Dataset(spark, folder).current("bookings").select("booking_id")
    return rows.exact_sample(b, "booking_id", seed, name, frac)
