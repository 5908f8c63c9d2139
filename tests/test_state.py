"""Feeds and current tables of a delivery folder, written once and read by every later step."""

from __future__ import annotations

from contrail.plans.state import Dataset
from tests.rows import booking, customer, write_feeds


def test_staged_feeds_are_screened_once(spark, sf0001, tmp_path):
    folder = write_feeds(spark, sf0001, str(tmp_path / "feeds"), {
        "customers": [customer(1, 1, "ann@example.com")], "bookings": [booking(1, 1, 1), booking(2, 1, 2)]})
    data = Dataset(spark, folder, materialize_to=str(tmp_path / "state"))
    for entity in ("customers", "bookings"):
        data.stage(entity)
    files = data.screened("bookings").inputFiles()
    assert files and all("/state/screened/bookings/" in f for f in files)
    assert [r["booking_id"] for r in data.current("bookings").collect()] == [1]
    assert {r["booking_id"]: r["reasons"] for r in data.screened("bookings").collect()} == {1: [], 2: ["orphan_customer"]}


def test_versions_are_ordered_only_where_the_shuffle_put_them(spark, sf0001, tmp_path):
    folder = write_feeds(spark, sf0001, str(tmp_path / "feeds"), {"bookings": [booking(1, 1, 1)]})
    data = Dataset(spark, folder)
    for rows in (data.current("bookings"), data.daily("bookings")):
        plan = rows._jdf.queryExecution().executedPlan().toString()  # from the result down to the files
        assert plan.rindex("Sort [booking_id") < plan.index("Exchange hashpartitioning(booking_id")
