"""Skew-safe ordinals, seats, dense ids and samples against brute force."""

from __future__ import annotations

import hashlib
import math

from pyspark.sql import Window
from pyspark.sql import functions as F

from contrail.operators import rows
from contrail.plans import ops


def test_bucketed_ordinal_matches_row_number_with_a_hot_group(spark):
    # One group holds a third of the rows; ids are sparse so buckets vary in size.
    data = [(0 if i % 3 == 0 else i % 17, i * 7 + (i % 5)) for i in range(3000)]
    df = spark.createDataFrame(data, "g bigint, id bigint")
    got = rows.bucketed_ordinal(df, ["g"], ["id"], [F.floor(F.col("id") / 100)])
    want = df.withColumn("ordinal", (F.row_number().over(Window.partitionBy("g").orderBy("id")) - 1).cast("bigint"))
    assert sorted(got.select("g", "id", "ordinal").collect()) == sorted(want.collect())


def test_global_ordinal_is_gap_free(spark):
    df = spark.createDataFrame([(i % 4, i * 3) for i in range(500)], "day int, id bigint")
    got = rows.bucketed_ordinal(df, [], ["day", "id"], [F.col("day"), F.floor(F.col("id") / 64)])
    ordered = [r.ordinal for r in got.orderBy("day", "id").collect()]
    assert ordered == list(range(500))


def test_exact_sample_matches_brute_force(spark):
    ids = list(range(1, 2001)) + [10 ** 12 + 5]
    df = spark.createDataFrame([(i,) for i in ids], "booking_id bigint")
    got = sorted(r.booking_id for r in rows.exact_sample(df, "booking_id", 42, "bookings", 0.01).collect())
    ranked = sorted(ids, key=lambda i: (hashlib.sha256(f"42|bookings|{i}".encode()).hexdigest(), i))
    assert got == sorted(ranked[: math.floor(len(ids) * 0.01)])
    other = {r.booking_id for r in rows.exact_sample(df, "booking_id", 42, "payments", 0.01).collect()}
    assert other != set(got)


def test_sample_exact_size(spark, sf001):
    n = ops.Dataset(spark, sf001).current("bookings").count()
    assert ops.sample_exact(spark, sf001).count() == math.floor(n * 0.01)


def test_assign_seats_first_rows(spark, sf001):
    seats = ops.assign_seats(spark, sf001)
    w = Window.partitionBy("flight_id").orderBy("booking_id")
    brute = ops.Dataset(spark, sf001).current("bookings").select(
        "booking_id", (F.row_number().over(w) - 1).cast("bigint").alias("ordinal"))
    assert seats.select("booking_id", "ordinal").exceptAll(brute).count() == 0
    assert seats.count() == brute.count()


def test_dense_ids_cover_the_range(spark, sf001):
    ids = ops.assign_dense_ids(spark, sf001)
    n = ids.count()
    agg = ids.agg(F.min("dense_id"), F.max("dense_id"), F.countDistinct("dense_id")).first()
    assert tuple(agg) == (1, n, n)
