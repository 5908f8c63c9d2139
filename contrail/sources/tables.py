"""Bronze feed tables: every delivered row with its lineage.

Each feed is one Parquet table per entity inside a folder. Master data and
change feeds hold the contract columns as sent plus ``extract_date`` and the
four lineage columns; payments arrive as settlement envelopes and baggage as
raw JSON lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail import contracts
from contrail.session import ensure_utc, let_workers_import

FEED_TABLES = ("airlines", "airports", "aircraft", "routes", "customers", "flights",
               "bookings", "feedback", "payment_envelopes", "baggage_lines")
DELIVERY_TABLES = ("extract_manifest", "landing_files")


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    ensure_utc(spark)
    let_workers_import(spark)
    if table == "payment_envelopes":
        # An envelope holds up to a whole file of payments, and Spark's batch reader thousands of envelopes at once.
        spark.conf.set("spark.sql.parquet.enableNestedColumnVectorizedReader", "false")
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def read_feed(spark: SparkSession, folder: str, entity: str) -> DataFrame:
    """The bronze table of an entity, by entity name (``payments`` reads envelopes)."""
    return read_table(spark, folder, contracts.BY_ENTITY[entity].table)


def read_lake(spark: SparkSession, root: str, entity: str, dates: list[str] | None = None) -> DataFrame:
    """Lake partitions of an entity; a date filter prunes partitions at the scan."""
    df = spark.read.parquet(f"{root.rstrip('/')}/{entity}")
    if dates:
        df = df.where(F.col("extract_date").isin([F.lit(d).cast("date") for d in dates]))
    return df


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan that yields fewer splits than the cluster has cores.

    Row-heavy parsing (JSON lines, exploded envelopes) otherwise runs in as
    many tasks as the input has row groups. Large inputs already split into
    many partitions and are returned unchanged, so no shuffle is added there.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df
