"""Version order, latest version per key, and the current state of an entity.

The version order is ``updated_at``, ``extract_date``, ``ingestion_timestamp``,
``file_name``, then the remaining raw values as text, all descending, so every
tie is broken the same way on every run. Picking the latest row per key is a
``row_number() = 1`` filter over a window partitioned by the key. Whole feeds are
dealt out by key first (``by_key``): a key has few versions, and Spark would
otherwise sort every file split, however large, before it shuffles the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.operators.conform import accepted

VERSION_ORDER = ("updated_at", "extract_date", "ingestion_timestamp", "file_name", "_tiebreak")
# Within one extract date the date itself cannot break a tie.
DAILY_ORDER = ("updated_at", "ingestion_timestamp", "file_name", "_tiebreak")


def _desc(names: tuple[str, ...]) -> list[Column]:
    return [F.col(n).desc_nulls_last() for n in names]


def by_key(df: DataFrame, key: str) -> DataFrame:
    """The rows dealt out by key, so that the tasks that order versions are as large as the shuffle makes them."""
    return df.repartition(key)


def latest_per_key(df: DataFrame, keys: list[str], order: tuple[str, ...] = VERSION_ORDER) -> DataFrame:
    """One row per key: the first in ``order`` (all descending, nulls last)."""
    w = Window.partitionBy(*keys).orderBy(*_desc(order))
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def rank_versions(df: DataFrame, keys: list[str], order: tuple[str, ...] = VERSION_ORDER) -> DataFrame:
    """Adds ``_rn``: 1 for the latest version of each key, 2 for the next, and so on."""
    w = Window.partitionBy(*keys).orderBy(*_desc(order))
    return df.withColumn("_rn", F.row_number().over(w))


def daily_versions(screened: DataFrame, key: str) -> DataFrame:
    """Accepted rows collapsed to one per (key, extract_date): the lake partition content."""
    return latest_per_key(by_key(accepted(screened), key), [key, "extract_date"], DAILY_ORDER)


def latest_snapshot_keys(screened: DataFrame, key: str) -> DataFrame:
    """Keys with any row, accepted or rejected, in the newest snapshot of a master table."""
    newest = screened.agg(F.max("extract_date").alias("_newest"))
    return (screened.join(F.broadcast(newest), F.col("extract_date") == F.col("_newest"))
            .where(F.col(key).isNotNull()).select(key).distinct())


def current_versions(screened: DataFrame, key: str, snapshot: bool = False) -> DataFrame:
    """The latest accepted version per key; for snapshots only keys of the newest one."""
    current = latest_per_key(by_key(accepted(screened), key), [key])
    if snapshot:
        current = current.join(latest_snapshot_keys(screened, key), key, "left_semi")
    return current


def removed_keys(screened: DataFrame, key: str) -> DataFrame:
    """Snapshot keys missing from the newest snapshot, with the snapshot date that dropped them."""
    dates = screened.select("extract_date").distinct()
    last_seen = screened.where(F.col(key).isNotNull()).groupBy(key).agg(F.max("extract_date").alias("last_seen"))
    # Snapshot dates are one per delivery day: a small table, so one task may order it.
    following = dates.select(F.col("extract_date").alias("last_seen"),
                             F.lead("extract_date").over(Window.orderBy("extract_date")).alias("removed_on"))
    return last_seen.join(F.broadcast(following.where("removed_on IS NOT NULL")), "last_seen") \
        .select(key, "last_seen", "removed_on")
