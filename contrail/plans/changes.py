"""Current tables, customer history, late rows, replays, watermarks and slices."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail import contracts
from contrail.operators import changes, conform, versions
from contrail.plans.state import Dataset

BOOKING_COLUMNS = contracts.BOOKINGS.names + ["extract_date"]


def upsert_current_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Current bookings: the latest accepted version of every booking_id."""
    return Dataset(spark, folder).current("bookings")


def upsert_current_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Current flights: the latest accepted version, so late delay corrections win."""
    return Dataset(spark, folder).current("flights")


def sync_current_aircraft(spark: SparkSession, folder: str) -> DataFrame:
    """Aircraft of the newest snapshot, each at its last accepted version."""
    return Dataset(spark, folder).current("aircraft")


def removed_aircraft(spark: SparkSession, folder: str) -> DataFrame:
    """Aircraft dropped from the snapshots, with the snapshot date that dropped them."""
    return versions.removed_keys(Dataset(spark, folder).screened("aircraft"), "aircraft_id")


CUSTOMER_ATTRIBUTES = ["first_name", "last_name", "email", "phone", "date_of_birth", "nationality",
                       "loyalty_tier"]


def customer_history(data: Dataset) -> DataFrame:
    rows = conform.accepted(data.screened("customers"))
    return changes.scd2(rows, "customer_id", ["loyalty_tier", "email", "phone"], "customer_sk",
                        CUSTOMER_ATTRIBUTES)


def customer_scd2(spark: SparkSession, folder: str) -> DataFrame:
    """Customer history, type 2 on tier, e-mail and phone, with half-open validity."""
    return customer_history(Dataset(spark, folder))


def customer_arrivals(data: Dataset) -> DataFrame:
    """Per customer: first extract date with any row, and with an accepted row."""
    screened = data.screened("customers")
    return (screened.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
            .agg(F.min("extract_date").alias("_first_seen"),
                 F.min(F.when(F.size("reasons") == 0, F.col("extract_date"))).alias("_first_accepted")))


def pending_bookings(data: Dataset) -> DataFrame:
    """Bookings that fail only the customer check on their own extract date.

    A booking waits while its customer has no accepted row dated on or before
    the booking's date; it is released on the customer's first accepted date.
    """
    screened = data.screened("bookings")
    only_customer = F.filter("reasons", lambda r: r != F.lit("orphan_customer"))
    candidates = screened.where(F.size(only_customer) == 0)
    joined = candidates.join(customer_arrivals(data), "customer_id", "left")
    waiting = joined.where(F.col("_first_accepted").isNull()
                           | (F.col("_first_accepted") > F.col("extract_date")))
    waiting = versions.latest_per_key(waiting, ["booking_id", "extract_date"], versions.DAILY_ORDER)
    return waiting.select(
        "booking_id", "extract_date", "customer_id",
        F.when(F.col("_first_seen") <= F.col("extract_date"), F.lit("parent_quarantined"))
        .otherwise(F.lit("parent_missing")).alias("pending_reason"),
        F.col("_first_accepted").alias("released_on"))


def release_late_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Held bookings, why they wait, and the extract date their customer is accepted."""
    return pending_bookings(Dataset(spark, folder))


def replay_report(data: Dataset) -> DataFrame:
    """What each extract day changes in the current bookings table, day by day.

    Instead of looping over days, each key's day version is compared with the
    best version of all earlier days (a running maximum over a window
    partitioned by key and ordered by date), which is the table the day starts
    from.
    """
    screened = data.screened("bookings")
    day = versions.daily_versions(screened, "booking_id")
    order_fields = ["updated_at", "extract_date", "ingestion_timestamp", "file_name", "_tiebreak"]
    payload = contracts.BOOKINGS.names
    day = day.withColumns({
        "_order": F.struct(*order_fields),
        "_payload": F.struct(*payload),
    })
    w = (Window.partitionBy("booking_id").orderBy("extract_date")
         .rowsBetween(Window.unboundedPreceding, -1))
    best_before = F.max(F.struct(F.col("_order").alias("o"), F.col("_payload").alias("p"))).over(w)
    day = day.withColumn("_before", best_before)
    later = F.col("_order") > F.col("_before.o")
    differs = ~F.col("_payload").eqNullSafe(F.col("_before.p"))
    labels = day.select(
        "extract_date",
        F.when(F.col("_before").isNull(), F.lit("inserted"))
        .when(later & differs, F.lit("updated")).otherwise(F.lit("unchanged")).alias("_label"))
    per_day = labels.groupBy("extract_date").agg(
        F.count_if(F.col("_label") == "inserted").alias("inserted"),
        F.count_if(F.col("_label") == "updated").alias("updated"),
        F.count_if(F.col("_label") == "unchanged").alias("unchanged"))
    read = screened.groupBy("extract_date").agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(F.size("reasons") > 0).alias("rejected"))
    report = read.join(per_day, "extract_date", "left").fillna(0, ["inserted", "updated", "unchanged"])
    # One row per extract day: a small table, so an unpartitioned running sum is fine.
    running = Window.orderBy("extract_date").rowsBetween(Window.unboundedPreceding, 0)
    return report.select("extract_date", "rows_read", "rejected", "inserted", "updated", "unchanged",
                         F.sum("inserted").over(running).cast("bigint").alias("current_rows"))


def replay_extract_days(spark: SparkSession, folder: str) -> DataFrame:
    """Per extract day: rows read, rejected, inserted, updated, unchanged, table size after."""
    return replay_report(Dataset(spark, folder))


WATERMARK = dt.datetime(2025, 4, 1, tzinfo=dt.timezone.utc)


def watermark_increment(spark: SparkSession, folder: str, watermark: dt.datetime = WATERMARK) -> DataFrame:
    """Raw booking rows changed strictly after the watermark, and the next watermark."""
    raw = Dataset(spark, folder).raw("bookings")
    inc = raw.where(F.col("updated_at") > F.lit(watermark))
    nxt = inc.agg(F.coalesce(F.max("updated_at"), F.lit(watermark)).alias("next_watermark"))
    return inc.crossJoin(F.broadcast(nxt)).select(*raw.columns, "next_watermark")


def classify_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Aircraft keys between consecutive snapshots: insert, update, unchanged or missing."""
    raw = Dataset(spark, folder).raw("aircraft")
    raw = raw.withColumn("_tiebreak", conform._tiebreak(raw)).where(F.col("aircraft_id").isNotNull())
    per_date = versions.latest_per_key(raw, ["aircraft_id", "extract_date"], versions.VERSION_ORDER)
    compared = ["airline_id", "tail_number", "manufacturer", "model", "capacity", "manufacture_year",
                "status", "created_at", "updated_at"]
    return changes.label_snapshot_changes(per_date, "aircraft_id", compared)


AS_OF = dt.date(2025, 4, 15)


def bookings_as_of(data: Dataset, as_of: dt.date) -> DataFrame:
    """Bookings as they stood after ``as_of``: only rows and customers delivered by then."""
    return Dataset(data.spark, data.folder, as_of=as_of).current("bookings").select(*BOOKING_COLUMNS)


def slice_snapshot(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """The bookings table reconstructed as of an extract date."""
    return bookings_as_of(Dataset(spark, folder), as_of)


SLICE_DATES = ["2025-04-01", "2025-04-02", "2025-04-03"]


def slice_incremental(spark: SparkSession, folder: str, dates: list[str] = SLICE_DATES) -> DataFrame:
    """Current bookings born or changed on each given date, tagged with that date."""
    current = Dataset(spark, folder).current("bookings")
    plan = changes.date_plan(spark, dates, "incremental")
    return changes.incremental_slices(current, plan).select(*BOOKING_COLUMNS)


def extract_batches(spark: SparkSession, folder: str, dates: list[str] = SLICE_DATES,
                    mode: str = "window") -> DataFrame:
    """Daily booking extracts over a date window, full or incremental per date."""
    current = Dataset(spark, folder).current("bookings")
    plan = changes.date_plan(spark, dates, mode)
    return changes.extract_batches(current, plan).select(*BOOKING_COLUMNS, "slice_mode")
