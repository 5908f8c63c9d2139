"""Ordinals, seats and exact samples without a global or single-group window.

A window partitioned by a group sends the whole group to one task, and an
unpartitioned window sends everything to one task. ``bucketed_ordinal``
instead splits each group into buckets of consecutive order values, numbers
rows inside each bucket, and adds the count of rows in all earlier buckets
of the group. The bucket-count table has one row per non-empty bucket, so a
hot group is spread over many tasks and the result is exact.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEAT_LETTERS = "ABCDEF"


def bucketed_ordinal(df: DataFrame, group: list[str], order: list[str], bucket: list[Column],
                     name: str = "ordinal") -> DataFrame:
    """0-based position of each row within its group, in ascending ``order``.

    ``bucket`` expressions must be non-decreasing along ``order`` within a group
    (for example a date, or an id divided by a fixed width).
    """
    bnames = [f"_b{i}" for i in range(len(bucket))]
    df = df.withColumns({n: b for n, b in zip(bnames, bucket)})
    keys = group + bnames
    local = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1
    df = df.withColumn("_local", local)
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.partitionBy(*group).orderBy(*bnames)
                              .rowsBetween(Window.unboundedPreceding, -1)) if group else \
        F.sum("_n").over(Window.orderBy(*bnames).rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.withColumn("_offset", F.coalesce(before, F.lit(0))).drop("_n")
    return (df.join(offsets, keys, "inner")
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
            .drop(*bnames, "_local", "_offset"))


def seat_label(ordinal: Column) -> Column:
    """Row ``k div 6 + 1`` and letter ``ABCDEF[k mod 6]``: ordinals 0, 5, 6 are 1A, 1F, 2A."""
    letter = F.substring(F.lit(SEAT_LETTERS), (F.pmod(ordinal, F.lit(6)) + 1).cast("int"), 1)
    return F.concat((F.floor(ordinal / 6) + 1).cast("string"), letter)


def sample_hash(seed: int, name: str, key: Column) -> Column:
    """Lower-case hex SHA-256 of ``seed|name|key``."""
    return F.sha2(F.concat_ws("|", F.lit(str(seed)), F.lit(name), key.cast("string")), 256)


def exact_sample(df: DataFrame, key: str, seed: int, name: str, frac: float,
                 bucket_chars: int = 4) -> DataFrame:
    """The first floor(n·frac) rows ranked by (hash, key), without sorting the others.

    Hash prefixes are uniform, so a histogram over the first ``bucket_chars`` hex characters (at
    most 16^bucket_chars rows) finds the bucket where the sample ends; only its rows are ranked.
    """
    hashed = df.select(key, sample_hash(seed, name, F.col(key)).alias("hash"))
    bucket = F.substring("hash", 1, bucket_chars)
    sizes = sorted(hashed.groupBy(bucket.alias("bucket")).count().collect())
    left = math.floor(sum(n for _, n in sizes) * frac)
    for cut, n in sizes:
        if n > left:
            return hashed.where(bucket < cut).union(hashed.where(bucket == cut).orderBy("hash", key).limit(left))
        left -= n
    return hashed
