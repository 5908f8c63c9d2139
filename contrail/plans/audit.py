"""Audit of a load: what arrived, what was rejected and which defects it showed.

Every feed is first reduced to one row per file; entity, system, day and run totals come from
these rows by grouping sets, so they add up from level to level.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail import contracts
from contrail.operators import conform
from contrail.plans import quality
from contrail.plans.state import Dataset
from contrail.session import fresh_dir
from contrail.sinks import lake

FILE = ["extract_date", "file_name"]


def file_counts(data: Dataset) -> DataFrame:
    """Rows, rejected rows and defect tags per file: ``entity``, ``extract_date``, ``file_name``, ``row_count``, ``rejected``, ``defects``.

    A file has one row with its counts and one for each check of its defects. Envelopes without
    transactions count as files.
    """
    def part(entity: str, files: DataFrame) -> DataFrame:
        missing = {"row_count": F.lit(0), "rejected": F.lit(0), "defects": F.array().cast("array<string>")}
        files = files.withColumns({name: c for name, c in missing.items() if name not in files.columns})
        return files.select(F.lit(entity).alias("entity"), *FILE, F.col("row_count").cast("long"), F.col("rejected").cast("long"), "defects")

    parts = [part("payments", conform.envelope_headers(data.raw("payments")).where("transactions = 0").select(*FILE).distinct())]
    for c in contracts.ALL:
        counts = data.screened(c.entity).groupBy(*FILE).agg(
            F.count(F.lit(1)).alias("row_count"), F.count_if(F.size("reasons") > 0).alias("rejected"))
        parts.append(part(c.entity, counts))
    for entity, rows, flags in quality.defect_flags(data):
        tags = F.array_compact(F.array(*[F.when(F.max(found), F.lit(tag)) for tag, found in flags.items()]))
        parts.append(part(entity, rows.groupBy(*FILE).agg(tags.alias("defects"))))
    repeated = quality.repeated_bookings(data).select(*FILE, F.array(F.lit("duplicate_booking_rows")).alias("defects")).distinct()
    parts.append(part("bookings", repeated))
    return reduce(DataFrame.union, parts)


def audit_levels(files: DataFrame) -> DataFrame:
    """Totals of ``file_counts`` per entity and day, per source system and day, per day and for the run."""
    code = F.create_map(*[F.lit(x) for code, entities in contracts.SYSTEM_ENTITIES.items() for e in entities for x in (e, code)])
    day, system, entity = F.col("extract_date"), F.col("source_system_code"), F.col("entity")
    totals = files.withColumn("source_system_code", code[F.col("entity")]).groupingSets(
        [[day, system, entity], [day, system], [day], []], day, system, entity).agg(
        F.grouping_id().alias("_left_out"), F.count_distinct("file_name").alias("files"), F.sum("row_count").alias("row_count"),
        F.sum("rejected").alias("rejected"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("defects")))).alias("defects"))
    # The grouping id has a bit for each column that a level leaves out.
    level = F.element_at(F.create_map(*[F.lit(x) for x in (0, "entity", 1, "system", 3, "day", 7, "run")]), F.col("_left_out").cast("int"))
    return totals.select(level.alias("level"), "extract_date", "source_system_code", "entity", "files",
                         F.coalesce("row_count", F.lit(0)).alias("row_count"), F.coalesce("rejected", F.lit(0)).alias("rejected"), "defects")


def write_audit(data: Dataset, root: str) -> DataFrame:
    """Write the audit as a new version of the table ``root`` and return what is stored."""
    audit = audit_levels(file_counts(data))
    return data.spark.read.schema(audit.schema).parquet(lake.write_version(audit, root))


def run_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Files, rows, rejected rows and defect tags per entity, source system and day, and for the whole run."""
    return write_audit(Dataset(spark, folder), fresh_dir(spark, "run-audit"))
