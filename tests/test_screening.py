"""Screening rules: each reason has a passing and a failing row, built by hand.

All names, e-mails, phones and codes below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from contrail.operators import conform, versions
from tests.rows import bronze, ts


def reasons_by_id(df, key):
    return {r[key]: sorted(r["reasons"]) for r in df.select(key, "reasons").collect()}


def test_airlines_trim_fold_and_reject(spark, sf0001):
    raw = bronze(spark, sf0001, "airlines", [
        {"airline_id": 1, "iata_code": "AB ", "icao_code": "ABC", "airline_name": " Test Air ", "status": " Active"},
        {"airline_id": 2, "iata_code": "  ", "icao_code": "ABD", "airline_name": "Blank Code", "status": "active"},
        {"airline_id": 3, "iata_code": "CD", "icao_code": "CDE", "airline_name": "Bad Status", "status": "closed"},
        {"airline_id": 4, "iata_code": None, "icao_code": "XYZ", "airline_name": "Two Faults", "status": None},
    ])
    s = conform.screen_airlines(raw)
    assert reasons_by_id(s, "airline_id") == {1: [], 2: ["null_required"], 3: ["bad_domain"],
                                              4: ["bad_domain", "null_required"]}
    row = s.where("airline_id = 1").first()
    assert (row.iata_code, row.airline_name, row.status) == ("AB", "Test Air", "active")


def test_airports_ranges(spark, sf0001):
    raw = bronze(spark, sf0001, "airports", [
        {"airport_id": 1, "iata_code": "AAA", "icao_code": "AAAA", "latitude": 10.0, "longitude": 20.0},
        {"airport_id": 2, "iata_code": "BBB", "icao_code": "BBBB", "latitude": 91.0, "longitude": 20.0},
        {"airport_id": 3, "iata_code": "CCC", "icao_code": "CCCC", "latitude": float("nan"), "longitude": 0.0},
        {"airport_id": 4, "iata_code": "DDD", "icao_code": "DDDD", "latitude": None, "longitude": 0.0},
    ])
    assert reasons_by_id(conform.screen_airports(raw), "airport_id") == {
        1: [], 2: ["bad_range"], 3: ["bad_range"], 4: ["null_required"]}


def test_routes_flag_and_endpoints(spark, sf0001):
    base = {"airline_id": 1, "origin_airport_id": 1, "dest_airport_id": 2, "distance_km": 100.0,
            "typical_duration_min": 60}
    raw = bronze(spark, sf0001, "routes", [
        {**base, "route_id": 1, "is_international": " Y"},
        {**base, "route_id": 2, "is_international": "N"},
        {**base, "route_id": 3, "is_international": ""},
        {**base, "route_id": 4, "is_international": "y"},
        {**base, "route_id": 5, "is_international": "N", "dest_airport_id": 1},
    ])
    s = conform.screen_routes(raw)
    assert reasons_by_id(s, "route_id") == {1: [], 2: [], 3: ["blank_intl_flag"], 4: ["blank_intl_flag"],
                                            5: ["same_endpoints"]}
    assert {r.route_id: r.is_international for r in s.where("route_id <= 2").collect()} == {1: True, 2: False}


def test_customers_cleaning_and_duplicate_email(spark, sf0001):
    raw = bronze(spark, sf0001, "customers", [
        {"customer_id": 1, "first_name": " Ana ", "email": " Ana@Example.TEST ", "phone": "012-345 67",
         "date_of_birth": "02/03/1990", "loyalty_tier": "GOLD"},
        {"customer_id": 2, "email": "ana@example.test", "date_of_birth": "1990-01-01", "loyalty_tier": "silver"},
        {"customer_id": 3, "email": None, "date_of_birth": "1990-01-01", "loyalty_tier": "silver"},
        {"customer_id": 4, "email": "d@example.test", "date_of_birth": "13/40/1990", "loyalty_tier": "bronze"},
    ])
    s = conform.screen_customers(raw)
    assert reasons_by_id(s, "customer_id") == {1: [], 2: ["duplicate_email"], 3: ["null_email"],
                                               4: ["bad_date", "bad_domain"]}
    row = s.where("customer_id = 1").first()
    assert (row.first_name, row.email, row.phone, row.date_of_birth, row.loyalty_tier) == \
        ("Ana", "ana@example.test", "01234567", dt.date(1990, 2, 3), "gold")


def test_duplicate_email_ignores_rejected_owner(spark, sf0001):
    raw = bronze(spark, sf0001, "customers", [
        {"customer_id": 1, "email": "x@example.test", "loyalty_tier": "platinum-plus"},
        {"customer_id": 2, "email": "X@example.test", "loyalty_tier": "gold"},
    ])
    assert reasons_by_id(conform.screen_customers(raw), "customer_id") == {1: ["bad_domain"], 2: []}


def test_flights_domains_and_warnings(spark, sf0001):
    base = {"flight_number": "TT1", "airline_id": 1, "aircraft_id": 1, "route_id": 1, "origin_airport_id": 1,
            "dest_airport_id": 2, "scheduled_departure_ts": ts("2025-03-01 10:00:00"),
            "scheduled_arrival_ts": ts("2025-03-01 12:00:00"), "delay_minutes": 0}
    raw = bronze(spark, sf0001, "flights", [
        {**base, "flight_id": 1, "status": "DELAYED"},
        {**base, "flight_id": 2, "status": "Arrived", "actual_departure_ts": None},
        {**base, "flight_id": 3, "status": "cancelled", "cancellation_reason": "Aliens"},
        {**base, "flight_id": 4, "status": "diverted"},
        {**base, "flight_id": 5, "status": None},
    ])
    s = conform.screen_flights(raw)
    assert reasons_by_id(s, "flight_id") == {1: [], 2: [], 3: ["bad_domain"], 4: [], 5: ["null_required"]}
    warn = {r.flight_id: r.warnings for r in s.collect()}
    assert warn[1] == ["delayed_status_with_zero_delay"]
    assert warn[2] == ["arrived_flight_null_actual_departure"]
    assert warn[4] == []


def test_bookings_rules_and_orphans(spark, sf0001):
    customers = spark.createDataFrame([(10, dt.date(2025, 3, 1))], "customer_id bigint, extract_date date")
    base = {"booking_ref": "AAAAAB ", "customer_id": 10, "flight_id": 1, "booking_ts": ts("2025-02-01 00:00:00"),
            "cabin_class": "Economy", "booking_status": "CONFIRMED", "fare_amount": "$120.50"}
    raw = bronze(spark, sf0001, "bookings", [
        {**base, "booking_id": 1},
        {**base, "booking_id": 2, "fare_amount": "n/a"},
        {**base, "booking_id": 3, "customer_id": 9999999},
        {**base, "booking_id": 4, "cabin_class": "steerage", "booking_ref": None},
        {**base, "booking_id": 5, "customer_id": None, "fare_amount": "NaN"},
    ])
    s = conform.screen_bookings(raw, customers)
    assert reasons_by_id(s, "booking_id") == {1: [], 2: ["bad_fare"], 3: ["orphan_customer"],
                                              4: ["bad_domain", "null_required"],
                                              5: ["bad_fare", "orphan_customer"]}
    row = s.where("booking_id = 1").first()
    assert (row.booking_ref, row.cabin_class, row.booking_status, row.fare_amount) == \
        ("AAAAAB", "economy", "confirmed", 120.5)


def test_exact_repeats_collapse_and_latest_version_wins(spark, sf0001):
    customers = spark.createDataFrame([(10, dt.date(2025, 3, 1))], "customer_id bigint, extract_date date")
    base = {"booking_id": 1, "booking_ref": "AAAAAB", "customer_id": 10, "flight_id": 1,
            "booking_ts": ts("2025-02-01 00:00:00"), "cabin_class": "economy", "fare_amount": "100"}
    raw = bronze(spark, sf0001, "bookings", [
        {**base, "booking_status": "confirmed", "updated_at": ts("2025-02-01 00:00:00")},
        {**base, "booking_status": "confirmed", "updated_at": ts("2025-02-01 00:00:00")},
        {**base, "booking_status": "checked_in", "updated_at": ts("2025-02-02 00:00:00")},
    ])
    daily = versions.daily_versions(conform.screen_bookings(raw, customers), "booking_id").collect()
    assert [r.booking_status for r in daily] == ["checked_in"]


def test_payments_amounts_and_reasons(spark, sf0001):
    def tx(pid, **kw):
        t = {"paymentId": pid, "bookingId": 1, "paidAt": "2025-02-18T01:36:39Z", "amount": "10.5",
             "currency": "usd", "method": "Card", "status": "CAPTURED", "txnRef": f"PAY{pid:012d}",
             "createdAt": "2025-02-18T01:36:39Z", "updatedAt": "2025-02-18T01:36:39+00:00",
             "source_system": "payment", "ingestion_timestamp": "2025-03-01T03:05:00Z", "batch_id": "B",
             "file_name": "F"}
        t.update(kw)
        return t
    raw = bronze(spark, sf0001, "payment_envelopes", [{
        "file_name": "F", "record_count": 5, "transactions": [
            tx(1), tx(2, amount='"$12.00"'), tx(3, txnRef=None), tx(4, amount="abc"), tx(5, method="cheque"),
        ]}])
    s = conform.screen_payments(raw)
    assert reasons_by_id(s, "payment_id") == {1: [], 2: [], 3: ["missing_transaction_ref"], 4: ["type_error"],
                                              5: ["bad_domain"]}
    row = s.where("payment_id = 2").first()
    assert (row.amount, row.currency, row.method, row.status) == (12.0, "USD", "card", "captured")


def test_empty_envelope_keeps_its_header(spark, sf0001):
    raw = bronze(spark, sf0001, "payment_envelopes", [{"file_name": "E", "record_count": 0, "transactions": []}])
    assert conform.screen_payments(raw).count() == 0
    assert conform.envelope_headers(raw).first().transactions == 0


def test_baggage_lines(spark, sf0001):
    good = {"bagId": 1, "pnrBookingId": 2, "bagTag": "BAG0000000001", "pieces": 2, "weightKg": 20.5,
            "bagStatus": "Loaded", "createdAt": "2025-03-03 17:36:00", "updatedAt": "2025-03-03T17:36:00",
            "stationCode": "XYZ", "ingestion_timestamp": "2025-03-04T02:15:00Z"}
    lines = [json.dumps(good), json.dumps({**good, "bagId": 3, "pieces": None}),
             '{"bagId": 4, "pnrBookingId": 2, "bagTag": "T", "pie',
             json.dumps({**good, "bagId": 5, "weightKg": "heavy", "bagStatus": "eaten"}), "[1, 2]"]
    raw = bronze(spark, sf0001, "baggage_lines",
                 [{"file_name": "B", "line_number": i + 1, "line": t} for i, t in enumerate(lines)])
    s = conform.screen_baggage(raw)
    got = {r.line_number: sorted(r.reasons) for r in s.collect()}
    assert got == {1: [], 2: ["null_piece_count"], 3: ["malformed_json"], 4: ["bad_domain", "type_error"],
                   5: ["malformed_json"]}
    row = s.where("line_number = 1").first()
    assert (row.baggage_id, row.status, row.residual, row.created_at) == \
        (1, "loaded", {"stationCode": "XYZ"}, dt.datetime(2025, 3, 3, 17, 36))


def test_feedback_ranges_keep_comment_text(spark, sf0001):
    base = {"customer_id": 1, "flight_id": 1, "booking_id": 1, "submitted_ts": ts("2025-03-02 00:00:00")}
    raw = bronze(spark, sf0001, "feedback", [
        {**base, "feedback_id": 1, "rating": 5, "nps_score": 10, "comments": "  très bien ✈\n"},
        {**base, "feedback_id": 2, "rating": 6, "nps_score": 5},
        {**base, "feedback_id": 3, "rating": 3, "nps_score": 11},
        {**base, "feedback_id": 4, "rating": None, "nps_score": 0},
    ])
    s = conform.screen_feedback(raw)
    assert reasons_by_id(s, "feedback_id") == {1: [], 2: ["bad_range"], 3: ["bad_range"], 4: ["null_required"]}
    assert s.where("feedback_id = 1").first().comments == "  très bien ✈\n"


def test_bookings_of_one_busy_customer_are_checked_by_many_tasks(spark, sf0001):
    raw = bronze(spark, sf0001, "bookings", [{"booking_id": n, "customer_id": 1} for n in range(400)])
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": "16"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        s = conform.screen_bookings(raw, spark.createDataFrame([(2,)], "customer_id long"))
        tasks = s.where(F.array_contains("reasons", "orphan_customer")).groupBy(F.spark_partition_id()).count().collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sum(r["count"] for r in tasks) == 400
    assert len(tasks) > 4
