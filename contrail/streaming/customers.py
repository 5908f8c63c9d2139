"""Structured Streaming for customer extracts, with e-mail owners kept across micro-batches.

The lowest customer id that ever holds an e-mail owns it, whichever file comes first. Each
micro-batch stores its screened rows and a new version of the owners. Where an e-mail passes to
a lower id, rows accepted earlier are withdrawn: their extract dates are settled again from the
stored rows, together with the dates of the new files. Lake and quarantine are thus right after
every micro-batch.

Everything is written below the micro-batch's number or as whole date partitions, and owners are
read as of the micro-batch before, so replaying one writes the same again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from contrail import contracts
from contrail.operators import conform, versions
from contrail.plans.ingest import quarantine
from contrail.sinks import lake
from contrail.streaming.bookings import epoch_path, file_stream, latest_epoch_before

COLUMNS = [*contracts.CUSTOMERS.names, "extract_date"]


def start_ingest(spark: SparkSession, source_dir: str, schema: StructType, out_root: str, checkpoint: str,
                 max_files: int = 16) -> StreamingQuery:
    """Conform each landed customer file once into dated lake partitions and quarantine."""

    def stored_rows(until: int) -> DataFrame:
        rows = spark.read.option("basePath", f"{out_root}/rows").parquet(f"{out_root}/rows/epoch=*")
        return rows.where(F.col("epoch") <= until)

    def per_batch(batch: DataFrame, epoch: int) -> None:
        path = epoch_path(out_root, "rows", epoch)
        conform.screen_customer_rows(batch).write.mode("overwrite").partitionBy("extract_date").parquet(path)
        new = spark.read.parquet(path)
        dates = [r[0] for r in new.select("extract_date").distinct().collect()]
        owners = conform.email_owners(new)
        before = latest_epoch_before(spark, out_root, "owners", epoch)
        if before:
            old = spark.read.parquet(before)
            passed = old.join(owners.withColumnRenamed("owner_id", "_new"), "email").where("_new < owner_id").select("email")
            rows = stored_rows(epoch - 1).where(F.size("reasons") == 0).join(passed, "email", "left_semi")
            dates += [r[0] for r in rows.select("extract_date").distinct().collect() if r[0] not in dates]
            owners = old.unionByName(owners).groupBy("email").agg(F.min("owner_id").alias("owner_id"))
        owners.write.mode("overwrite").parquet(epoch_path(out_root, "owners", epoch))
        owners = spark.read.parquet(epoch_path(out_root, "owners", epoch))
        settled = conform.with_email_owners(stored_rows(epoch).where(F.col("extract_date").isin(dates)).drop("epoch"), owners)
        lake.write_partitions(versions.daily_versions(settled, "customer_id").select(*COLUMNS), f"{out_root}/lake", "extract_date", dates=dates)
        lake.write_partitions(quarantine(settled, "customers"), f"{out_root}/quarantine", "extract_date", dates=dates)

    return (file_stream(spark, source_dir, schema, max_files).writeStream.foreachBatch(per_batch)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def ingested(spark: SparkSession, out_root: str) -> DataFrame:
    """The lake content: one accepted row per (customer_id, extract_date)."""
    schema = contracts.CUSTOMERS.schema.add("extract_date", "date")
    return spark.read.schema(schema).parquet(f"{out_root}/lake").select(*COLUMNS)
