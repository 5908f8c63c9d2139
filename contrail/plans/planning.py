"""Planning jobs: money received but not yet flown, booking forecasts, rebooking after
cancellations, connections worth selling, and customers registered more than once.

Each job has a function over DataFrames and an entry that feeds it the current tables of a
delivery folder.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.functions import clean
from contrail.operators.components import connected_components
from contrail.plans.state import Dataset
from contrail.session import let_workers_import

DAY_MICROS = 24 * 60 * 60 * 1_000_000
FORECAST_DAYS = (30, 14, 7)
MONEY = "decimal(38,6)"


def ticket_money(payments: DataFrame, bookings: DataFrame, flights: DataFrame) -> DataFrame:
    """Money received and earned per currency and day, and the balance still owed as flights or refunds.

    A captured payment is earned when its flight departs, or when it is received if that is later;
    never if the flight is cancelled or unknown.
    """
    flown = flights.where("status != 'cancelled'").select("flight_id", F.to_date("scheduled_departure_ts").alias("departs"))
    paid = (payments.where("status = 'captured' AND payment_ts IS NOT NULL")
            .select("booking_id", "currency", F.coalesce(F.col("amount"), F.lit(0)).cast(MONEY).alias("amount"), F.to_date("payment_ts").alias("paid"))
            .join(bookings.select("booking_id", "flight_id"), "booking_id", "left").join(flown, "flight_id", "left"))
    none = F.lit(0).cast(MONEY)
    moves = F.array(F.struct(F.col("paid").alias("day"), F.col("amount").alias("received"), none.alias("earned")),
                    F.struct(F.when(F.col("departs").isNotNull(), F.greatest("departs", "paid")).alias("day"), none.alias("received"),
                             F.col("amount").alias("earned")))
    days = paid.select("currency", F.inline(moves)).where("day IS NOT NULL").groupBy("currency", "day").agg(
        F.sum("received").alias("received"), F.sum("earned").alias("earned"))
    # One row per currency and day: a small table.
    so_far = Window.partitionBy("currency").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    sums = {"received": F.col("received"), "earned": F.col("earned"), "balance": F.sum(F.col("received") - F.col("earned")).over(so_far)}
    return days.select("currency", "day", *[F.round(c, 2).cast("double").alias(name) for name, c in sums.items()])


def unearned_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Ticket money received, earned by flying and still owed, day by day."""
    data = Dataset(spark, folder)
    return ticket_money(data.current("payments"), data.current("bookings"), data.current("flights"))


def forecast_bookings(flights: DataFrame, bookings: DataFrame, days: Iterable[int] = FORECAST_DAYS) -> DataFrame:
    """Forecast of each flight's bookings at each cut-off: those it has, plus what earlier flights of its route gained after theirs.

    Only flights that had departed by the cut-off count, so a forecast uses nothing that was unknown then.
    """
    days = list(days)
    departs, booked = F.unix_micros("scheduled_departure_ts"), F.unix_micros("booking_ts")
    flights = flights.where("status != 'cancelled'").select("flight_id", "route_id", departs.alias("departs"))
    made = bookings.select("flight_id", booked.alias("made")).join(flights, "flight_id").where("made < departs")
    counts = made.groupBy("flight_id").agg(F.count("*").alias("actual"), *[
        F.count_if(F.col("made") <= F.col("departs") - d * DAY_MICROS).alias(f"booked_{d}") for d in days])
    flights = flights.join(counts, "flight_id", "left").fillna(0)
    parts = []
    for d in days:
        earlier = Window.partitionBy("route_id").orderBy("departs").rangeBetween(Window.unboundedPreceding, -d * DAY_MICROS)
        mine = F.col(f"booked_{d}")
        parts.append(flights.select(
            "flight_id", F.lit(d).cast("long").alias("days_before"), "route_id", mine.alias("booked"), F.count("*").over(earlier).alias("earlier_flights"),
            (mine + F.avg(F.col("actual") - mine).over(earlier)).alias("forecast"), "actual"))
    return reduce(DataFrame.union, parts)


def forecast_flight_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Final bookings of each flight as forecast 30, 14 and 7 days ahead, beside what came true."""
    data = Dataset(spark, folder)
    return forecast_bookings(data.current("flights"), data.current("bookings"))


def _seat_route(waiting: pd.DataFrame, offered: pd.DataFrame) -> pd.DataFrame:
    """Seat one route's waiting bookings in order, each on the first later flight with a free seat."""
    offered = offered[offered["free"] > 0].sort_values(["departs", "flight_id"])
    departs, flights, free = (offered[c].to_numpy() for c in ("departs", "flight_id", "free"))
    free = free.copy()
    following = np.arange(len(free) + 1)  # the flight itself while it has seats, then a later one

    def first_free(i: int) -> int:
        while following[i] != i:
            following[i] = following[following[i]]
            i = following[i]
        return i

    waiting = waiting.sort_values(["left", "booking_ts", "booking_id"])
    rows = []
    for booking, flight, left in zip(waiting["booking_id"], waiting["flight_id"], waiting["left"]):
        i = first_free(int(np.searchsorted(departs, left, side="right")))
        if i == len(free):
            rows.append((booking, flight, None, None))
            continue
        rows.append((booking, flight, flights[i], (departs[i] - left) / 3.6e9))
        free[i] -= 1
        if not free[i]:
            following[i] = i + 1
    return pd.DataFrame(rows, columns=["booking_id", "cancelled_flight_id", "new_flight_id", "wait_hours"]).astype({"new_flight_id": "Int64", "wait_hours": "float64"})


def rebook(flights: DataFrame, bookings: DataFrame, aircraft: DataFrame) -> DataFrame:
    """A seat on a later flight of the route for each booking of a cancelled flight, first come, first served.

    Seats are handed out one after another, so a route is settled by one task; it gets only the
    route's stranded bookings and its flights.
    """
    let_workers_import(flights.sparkSession)
    taken = bookings.where("booking_status NOT IN ('cancelled', 'refunded')").groupBy("flight_id").agg(F.count("*").alias("taken"))
    flights = flights.select("flight_id", "route_id", "aircraft_id", "status", F.unix_micros("scheduled_departure_ts").alias("departs"))
    free = F.greatest(F.lit(0), F.coalesce("capacity", F.lit(0)) - F.coalesce("taken", F.lit(0)))
    offered = (flights.where("status != 'cancelled'").join(aircraft.select("aircraft_id", "capacity"), "aircraft_id", "left")
               .join(taken, "flight_id", "left").select("route_id", "flight_id", "departs", free.alias("free")))
    waiting = (bookings.where("booking_status != 'refunded'").select("booking_id", "flight_id", F.unix_micros("booking_ts").alias("booking_ts"))
               .join(flights.where("status = 'cancelled'").select("flight_id", F.col("route_id").alias("route"), F.col("departs").alias("left")), "flight_id"))
    return waiting.groupBy("route").cogroup(offered.groupBy("route_id")).applyInPandas(
        _seat_route, "booking_id long, cancelled_flight_id long, new_flight_id long, wait_hours double")


def rebook_passengers(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings of cancelled flights with the flight that takes them, or none."""
    data = Dataset(spark, folder)
    return rebook(data.current("flights"), data.current("bookings"), data.current("aircraft"))


def connections(flights: DataFrame, most_flights: int = 3, least_wait: int = 60, most_wait: int = 360) -> DataFrame:
    """The fastest journey between every two airports by up to ``most_flights`` flights; waits are in minutes.

    Of all journeys that start at one airport and end with the same flight, only the one that leaves
    last can be fastest, also when it goes on, so each step keeps one row of them. Flights meet
    within spans as long as the longest wait, which keeps busy airports from pairing all of theirs.
    """
    minute = 60_000_000
    span = most_wait * minute
    flights = flights.where("status != 'cancelled' AND scheduled_arrival_ts > scheduled_departure_ts").select(
        "flight_id", F.col("origin_airport_id").alias("origin"), F.col("dest_airport_id").alias("dest"),
        F.unix_micros("scheduled_departure_ts").alias("leaves"), F.unix_micros("scheduled_arrival_ts").alias("lands"))
    onward = flights.select("flight_id", F.col("origin").alias("at"), F.col("dest").alias("to"), F.col("leaves").alias("next_leaves"),
                            F.col("lands").alias("next_lands"), F.floor(F.col("leaves") / span).alias("span"))
    step = flights
    journeys = [step.withColumn("flights", F.lit(1).cast("long"))]
    for n in range(2, most_flights + 1):
        spans = F.sequence(F.floor((F.col("lands") + least_wait * minute) / span), F.floor((F.col("lands") + span) / span))
        waiting = step.select("origin", "leaves", "lands", F.col("dest").alias("at"), F.explode(spans).alias("span"))
        wait = F.col("next_leaves") - F.col("lands")
        met = waiting.join(onward, ["at", "span"]).where((wait >= least_wait * minute) & (wait <= span))
        step = met.groupBy("origin", "flight_id").agg(F.first("to").alias("dest"), F.max("leaves").alias("leaves"), F.first("next_lands").alias("lands"))
        journeys.append(step.select(*flights.columns).withColumn("flights", F.lit(n).cast("long")))
    took = (F.col("lands") - F.col("leaves")) / minute
    return (reduce(DataFrame.unionByName, journeys).where("origin != dest").groupBy("origin", "dest")
            .agg(F.min(F.struct(took.alias("minutes"), "flights")).alias("best"), F.min(F.when(F.col("flights") == 1, took)).alias("direct_minutes"))
            .select(F.col("origin").alias("origin_airport_id"), F.col("dest").alias("dest_airport_id"), "best.minutes", "best.flights", "direct_minutes"))


def fastest_connections(spark: SparkSession, folder: str) -> DataFrame:
    """The fastest journey between every two airports that the schedule links."""
    return connections(Dataset(spark, folder).current("flights"))


def persons(customers: DataFrame) -> DataFrame:
    """Customer ids brought together by a shared e-mail, or by phone and birth date, however long the chain.

    Ids are linked to the lowest id that shares the value, so a value that very many ids share gives
    one link for each. Rows without an id are left out.
    """
    rows = customers.where("customer_id IS NOT NULL").select(
        "customer_id", clean.fold_lower("email").alias("email"), clean.normalize_phone("phone").alias("phone"),
        clean.parse_mixed_date("date_of_birth").alias("born"), "updated_at", "extract_date", "ingestion_timestamp")
    keys = F.array_compact(F.array(
        F.when(F.col("email") != "", F.concat(F.lit("e"), F.col("email"))),
        F.when((F.col("phone") != "") & F.col("born").isNotNull(), F.concat(F.lit("p"), F.col("born").cast("string"), F.col("phone")))))
    held = rows.select("customer_id", F.explode(keys).alias("key")).distinct()
    links = held.join(held.groupBy("key").agg(F.min("customer_id").alias("first")), "key").where("customer_id != first")
    found = connected_components(links, "customer_id", "first").select(F.col("node").alias("customer_id"), F.col("root").alias("person_id"))
    # The latest row that has the detail, and the greatest text of equally late ones.
    latest = {c: F.max(F.when(F.col(c) != "", F.struct("updated_at", "extract_date", "ingestion_timestamp", F.col(c).alias("text")))) for c in ("email", "phone")}
    details = rows.groupBy("customer_id").agg(*[c.alias(name) for name, c in latest.items()])
    named = details.join(found, "customer_id", "left").withColumn("person_id", F.coalesce("person_id", "customer_id"))
    person = named.groupBy("person_id").agg(F.count("*").alias("accounts"), F.max("email")["text"].alias("email"), F.max("phone")["text"].alias("phone"))
    return named.select("customer_id", "person_id").join(person, "person_id").select("customer_id", "person_id", "accounts", "email", "phone")


def merge_duplicate_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer id with the person it belongs to and that person's newest contact details."""
    return persons(Dataset(spark, folder).raw("customers"))
