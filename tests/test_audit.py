"""The audit's levels on a hand-worked delivery."""

from __future__ import annotations

from contrail.plans.audit import run_audit
from contrail.session import fresh_dir
from tests.rows import airline, booking, customer, write_feeds


def test_levels_add_up(spark, sf0001):
    empty = {"file_name": "PROD_PAY_SETTLEMENT_20250301_AAAAAA0000.json", "record_count": 0, "transactions": []}
    same = booking(1, 1, 2)
    folder = write_feeds(spark, sf0001, fresh_dir(spark, "t-feeds"), {
        "airlines": [airline(1, 1, iata_code="A1 "), airline(2, 1, status=None)],
        "customers": [customer(2, 1, "a@mail.example", phone="1-2"), customer(3, 2, None)],
        "bookings": [same, same, booking(2, 1, 99, fare_amount="5")], "payment_envelopes": [empty]})
    got = {tuple(r)[:4]: tuple(r)[4:] for r in run_audit(spark, folder).collect()}
    first, second = customer(1, 1, "")["extract_date"], customer(1, 2, "")["extract_date"]
    bookings = ["duplicate_booking_rows", "fare_prefixed_with_dollar_sign", "orphan_passenger_id"]
    everything = sorted([*bookings, "iata_trailing_space", "phone_with_dashes"])
    assert got == {
        ("entity", first, "mdm", "airlines"): (1, 2, 1, ["iata_trailing_space"]),
        ("entity", first, "crm", "customers"): (1, 1, 0, ["phone_with_dashes"]),
        ("entity", second, "crm", "customers"): (1, 1, 1, ["null_email"]),
        ("entity", first, "pss", "bookings"): (1, 3, 1, bookings),
        ("entity", first, "pay", "payments"): (1, 0, 0, []),
        ("system", first, "mdm", None): (1, 2, 1, ["iata_trailing_space"]),
        ("system", first, "crm", None): (1, 1, 0, ["phone_with_dashes"]),
        ("system", second, "crm", None): (1, 1, 1, ["null_email"]),
        ("system", first, "pss", None): (1, 3, 1, bookings),
        ("system", first, "pay", None): (1, 0, 0, []),
        ("day", first, None, None): (4, 6, 2, everything),
        ("day", second, None, None): (1, 1, 1, ["null_email"]),
        ("run", None, None, None): (5, 7, 3, sorted([*everything, "null_email"]))}
