"""Planning jobs against hand-worked results and brute force over small made-up tables."""

from __future__ import annotations

import datetime as dt
import random
from itertools import product

import pytest

from contrail.plans import planning
from tests.rows import ts


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def at(minutes):
    return ts("2025-03-01 00:00:00") + dt.timedelta(minutes=minutes)


def test_ticket_money_is_earned_when_the_flight_departs(spark):
    flights = spark.createDataFrame([(1, "arrived", ts("2025-03-05 23:00:00")), (2, "cancelled", ts("2025-03-05 10:00:00"))],
                                    "flight_id long, status string, scheduled_departure_ts timestamp")
    bookings = spark.createDataFrame([(10, 1), (20, 2), (30, 99)], "booking_id long, flight_id long")
    payments = spark.createDataFrame([
        (10, "EUR", "captured", 100.1, ts("2025-03-01 09:00:00")), (10, "EUR", "captured", 0.2, ts("2025-03-07 09:00:00")),
        (20, "EUR", "captured", 50.0, ts("2025-03-01 10:00:00")), (30, None, "captured", 7.0, ts("2025-03-02 00:00:00")),
        (10, "EUR", "failed", 9.0, ts("2025-03-01 09:00:00")), (10, "EUR", "captured", 9.0, None)],
        "booking_id long, currency string, status string, amount double, payment_ts timestamp")
    got = {(r.currency, r.day.day): (r.received, r.earned, r.balance) for r in planning.ticket_money(payments, bookings, flights).collect()}
    assert got == {("EUR", 1): (150.1, 0.0, 150.1), ("EUR", 5): (0.0, 100.1, 50.0), ("EUR", 7): (0.2, 0.2, 50.0), (None, 2): (7.0, 0.0, 7.0)}


def test_forecast_uses_only_what_was_known(spark):
    day = 24 * 60
    # Flights of route 5 depart on days 40, 47 and 60; the second gains two bookings in its last week.
    flights = spark.createDataFrame([(1, 5, "arrived", at(40 * day)), (2, 5, "delayed", at(47 * day)), (3, 5, "arrived", at(60 * day)), (4, 5, "cancelled", at(41 * day))],
                                    "flight_id long, route_id long, status string, scheduled_departure_ts timestamp")
    bookings = spark.createDataFrame(
        [(1, at(33 * day)), (1, at(39 * day)), (1, at(40 * day)), (2, at(40 * day)), (2, at(41 * day)), (2, at(46 * day)), (3, at(10 * day)), (4, at(0))],
        "flight_id long, booking_ts timestamp")
    got = {(r.flight_id, r.days_before): tuple(r)[3:] for r in planning.forecast_bookings(flights, bookings).collect()}
    assert got == {
        (1, 30): (0, 0, None, 2), (1, 14): (0, 0, None, 2), (1, 7): (1, 0, None, 2),
        (2, 30): (0, 0, None, 3), (2, 14): (0, 0, None, 3), (2, 7): (1, 1, 2.0, 3),
        (3, 30): (1, 0, None, 1), (3, 14): (1, 1, 3.0, 1), (3, 7): (1, 2, 2.5, 1)}


def test_seats_go_first_come_first_served(spark):
    rng = random.Random(6)
    flights = [(i, rng.randrange(3), i % 4, rng.choice(["arrived", "cancelled"]), at(rng.randrange(40) * 60)) for i in range(60)]
    aircraft = {0: 1, 1: 2, 2: 3}
    bookings = [(i, rng.randrange(61), rng.choice(["confirmed", "cancelled", "refunded"]), at(rng.randrange(5))) for i in range(150)]
    free = {f: max(0, aircraft.get(a, 0) - sum(b[1] == f and b[2] == "confirmed" for b in bookings)) for f, _, a, status, _ in flights if status != "cancelled"}
    by_id = {f[0]: f for f in flights}
    waiting = [(by_id[b[1]][4], b[3], b[0], b[1]) for b in bookings if b[1] in by_id and by_id[b[1]][3] == "cancelled" and b[2] != "refunded"]
    want = []
    for left, _, booking, flight in sorted(waiting):
        later = sorted((f[4], f[0]) for f in flights if f[1] == by_id[flight][1] and f[4] > left and free.get(f[0], 0) > 0)
        if later:
            free[later[0][1]] -= 1
        want.append((booking, flight, later[0][1] if later else None, (later[0][0] - left).total_seconds() / 3600 if later else None))
    got = planning.rebook(
        spark.createDataFrame(flights, "flight_id long, route_id long, aircraft_id long, status string, scheduled_departure_ts timestamp"),
        spark.createDataFrame(bookings, "booking_id long, flight_id long, booking_status string, booking_ts timestamp"),
        spark.createDataFrame(list(aircraft.items()), "aircraft_id long, capacity long"))
    assert rows(got) == sorted(want, key=repr)


@pytest.mark.parametrize("seed", [1, 2])
def test_connections_equal_all_journeys(spark, seed):
    rng = random.Random(seed)
    flights = []
    for i in range(45):
        leaves = rng.randrange(3000)
        flights.append((i, rng.randrange(7), rng.randrange(7), rng.choice(["arrived", "arrived", "cancelled"]), at(leaves), at(leaves + rng.randrange(-5, 300))))
    flown = [f for f in flights if f[3] != "cancelled" and f[5] > f[4]]
    best = {}
    for n in (1, 2, 3):
        for legs in product(flown, repeat=n):
            if all(a[2] == b[1] and 60 <= (b[4] - a[5]).total_seconds() / 60 <= 360 for a, b in zip(legs, legs[1:])) and legs[0][1] != legs[-1][2]:
                pair, took = (legs[0][1], legs[-1][2]), (legs[-1][5] - legs[0][4]).total_seconds() / 60
                old = best.get(pair, (took, n, None))
                direct = min(x for x in (old[2], took if n == 1 else None, float("inf")) if x is not None)
                best[pair] = (*min(old[:2], (took, n)), None if direct == float("inf") else direct)
    frame = spark.createDataFrame(flights, "flight_id long, origin_airport_id long, dest_airport_id long, status string, "
                                           "scheduled_departure_ts timestamp, scheduled_arrival_ts timestamp")
    assert rows(planning.connections(frame)) == sorted(((*pair, *found) for pair, found in best.items()), key=repr)


def test_one_person_under_several_ids(spark):
    # People, addresses and numbers are made up.
    day = ts("2025-03-01 00:00:00")
    people = [(5, "A@mail.example ", "1-2", "1990-01-02", day), (3, "b@mail.example", "12", "01/02/1990", None), (9, "b@mail.example", "", None, None),
              (9, "c@mail.example", None, "bad", day), (7, None, "12", None, day), (8, "", "12", "bad", day), (None, "a@mail.example", "0", None, day)]
    frame = spark.createDataFrame([(*p, day.date(), day) for p in people], "customer_id long, email string, phone string, date_of_birth string, "
                                  "updated_at timestamp, extract_date date, ingestion_timestamp timestamp")
    assert rows(planning.persons(frame)) == [(3, 3, 3, "c@mail.example", "12"), (5, 3, 3, "c@mail.example", "12"), (7, 7, 1, None, "12"),
                                             (8, 8, 1, None, "12"), (9, 3, 3, "c@mail.example", "12")]
