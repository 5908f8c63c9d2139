"""Change-data laws: replay and order independence, history, late rows, slices."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from contrail.operators import conform, versions
from contrail.plans import changes as jobs
from contrail.plans.state import Dataset
from tests.rows import bronze, ts


def _current(df):
    return sorted(df.collect())


def test_replay_final_day_matches_current_table(spark, sf001):
    report = jobs.replay_extract_days(spark, sf001).orderBy("extract_date").collect()
    assert report[-1].current_rows == jobs.upsert_current_bookings(spark, sf001).count()
    assert all(r.inserted + r.updated + r.unchanged >= 0 for r in report)
    assert report[0].updated == 0 and report[0].unchanged == 0


def test_slice_snapshot_at_end_equals_current(spark, sf001):
    end = jobs.slice_snapshot(spark, sf001, as_of=dt.date(2030, 1, 1))
    assert end.exceptAll(jobs.upsert_current_bookings(spark, sf001)).count() == 0
    assert end.count() == jobs.upsert_current_bookings(spark, sf001).count()


def _customer(cid, tier, updated, day, email="c@example.test", phone="1"):
    return {"customer_id": cid, "email": email, "phone": phone, "loyalty_tier": tier,
            "date_of_birth": "1990-01-01", "created_at": ts("2020-01-01 00:00:00"), "updated_at": ts(updated),
            "extract_date": day, "ingestion_timestamp": ts(f"{day} 01:45:00"),
            "file_name": f"PROD_CRM_CUSTOMERS_{day:%Y%m%d}_AAAAAA0000.csv"}


def test_scd2_intervals_do_not_overlap(spark, sf001):
    hist = jobs.customer_scd2(spark, sf001)
    from pyspark.sql import Window
    w = Window.partitionBy("customer_id").orderBy("valid_from")
    bad = hist.withColumn("_next", F.lead("valid_from").over(w)).where(
        (F.col("valid_to") <= F.col("valid_from")) | (F.col("_next").isNotNull() & (F.col("_next") != F.col("valid_to"))))
    assert bad.count() == 0
    assert hist.where("is_current").groupBy("customer_id").count().where("count > 1").count() == 0


def test_release_late_bookings(spark, sf0001):
    days = [dt.date(2025, 3, 1), dt.date(2025, 3, 2), dt.date(2025, 3, 3)]
    customers = bronze(spark, sf0001, "customers", [
        {"customer_id": 7, "email": None, "loyalty_tier": "gold", "extract_date": days[0]},   # quarantined
        {"customer_id": 7, "email": "s@example.test", "loyalty_tier": "gold", "extract_date": days[2]},
        {"customer_id": 8, "email": "t@example.test", "loyalty_tier": "gold", "extract_date": days[1]},
    ])
    base = {"booking_ref": "AAAAAB", "flight_id": 1, "booking_ts": ts("2025-02-01 00:00:00"),
            "cabin_class": "economy", "booking_status": "confirmed", "fare_amount": "10"}
    bookings = bronze(spark, sf0001, "bookings", [
        {**base, "booking_id": 1, "customer_id": 7, "extract_date": days[1]},
        {**base, "booking_id": 2, "customer_id": 8, "extract_date": days[0]},
        {**base, "booking_id": 3, "customer_id": 9999999, "extract_date": days[0]},
        {**base, "booking_id": 4, "customer_id": 8, "extract_date": days[2]},
    ])

    class Fixed(Dataset):
        def raw(self, entity):
            return {"customers": customers, "bookings": bookings}[entity]

    got = {r.booking_id: (r.pending_reason, r.released_on) for r in jobs.pending_bookings(Fixed(spark, "")).collect()}
    assert got == {1: ("parent_quarantined", days[2]), 2: ("parent_missing", days[1]), 3: ("parent_missing", None)}


def test_extract_batches_window_mode(spark, sf001):
    out = jobs.extract_batches(spark, sf001)
    modes = {r.extract_date: r.slice_mode for r in out.select("extract_date", "slice_mode").distinct().collect()}
    assert modes == {dt.date(2025, 4, 1): "full", dt.date(2025, 4, 2): "incremental",
                     dt.date(2025, 4, 3): "incremental"}
    full = out.where("slice_mode = 'full'")
    assert full.where(F.to_date("created_at") > F.lit(dt.date(2025, 4, 1))).count() == 0
    assert out.groupBy("booking_id", "extract_date").count().where("count > 1").count() == 0


def test_watermark_excludes_old_updated_at(spark, sf001):
    out = jobs.watermark_increment(spark, sf001)
    assert out.where(F.col("updated_at") <= F.lit(jobs.WATERMARK)).count() == 0
    assert out.select("next_watermark").distinct().count() == 1


def test_classify_changes_labels(spark, sf001):
    out = jobs.classify_changes(spark, sf001)
    labels = {r.change for r in out.select("change").distinct().collect()}
    assert labels <= {"insert", "update", "unchanged", "missing"}
    assert out.where((F.col("change") != "update") & (F.size("changed_columns") > 0)).count() == 0
    assert out.where((F.col("change") == "update") & (F.size("changed_columns") == 0)).count() == 0
    first = Dataset(spark, sf001).raw("aircraft").agg(F.min("extract_date")).first()[0]
    assert out.where(F.col("extract_date") == F.lit(first)).count() == 0


def test_current_versions_keep_last_good_version(spark, sf0001):
    customers = spark.createDataFrame([(10, dt.date(2025, 3, 1))], "customer_id bigint, extract_date date")
    base = {"booking_id": 1, "booking_ref": "AAAAAB", "customer_id": 10, "flight_id": 1,
            "booking_ts": ts("2025-02-01 00:00:00"), "cabin_class": "economy", "booking_status": "confirmed"}
    raw = bronze(spark, sf0001, "bookings", [
        {**base, "fare_amount": "100", "updated_at": ts("2025-02-01 00:00:00"), "extract_date": dt.date(2025, 3, 1)},
        {**base, "fare_amount": "n/a", "updated_at": ts("2025-02-05 00:00:00"), "extract_date": dt.date(2025, 3, 2)},
    ])
    cur = versions.current_versions(conform.screen_bookings(raw, customers), "booking_id").collect()
    assert [(r.fare_amount, r.extract_date) for r in cur] == [(100.0, dt.date(2025, 3, 1))]


def test_classify_flights_without_arrival(spark, sf0001):
    from contrail.plans import ops

    base = {"flight_number": "TT1", "airline_id": 1, "aircraft_id": 1, "route_id": 1, "origin_airport_id": 1,
            "dest_airport_id": 2, "scheduled_departure_ts": ts("2025-03-01 10:00:00"),
            "scheduled_arrival_ts": ts("2025-03-01 12:00:00"), "delay_minutes": 0}
    raw = bronze(spark, sf0001, "flights", [
        {**base, "flight_id": 1, "status": "diverted"},
        {**base, "flight_id": 2, "status": "arrived", "actual_arrival_ts": ts("2025-03-01 12:15:00"),
         "delay_minutes": 15},
        {**base, "flight_id": 3, "status": "arrived", "actual_arrival_ts": ts("2025-03-01 11:57:00")},
        {**base, "flight_id": 4, "status": "cancelled", "cancellation_reason": "crew"},
    ])

    class Fixed(Dataset):
        def raw(self, entity):
            return raw

    import contrail.plans.ops as module
    original = module.Dataset
    module.Dataset = lambda spark, folder: Fixed(spark, folder)
    try:
        got = {r.flight_id: (r.derived_status, r.derived_delay, r.disagrees)
               for r in ops.classify_flights(spark, "").collect()}
    finally:
        module.Dataset = original
    assert got == {1: ("diverted", None, True), 2: ("delayed", 15, True), 3: ("arrived", 0, False),
                   4: ("cancelled", 0, False)}
