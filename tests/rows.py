"""Builders for small bronze tables with the same schema as the delivered feeds."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def feed_schema(spark: SparkSession, folder: str, table: str):
    return spark.read.parquet(os.path.join(folder, f"{table}.parquet")).schema


LINEAGE_DEFAULTS = {
    "source_system": "test",
    "ingestion_timestamp": ts("2025-03-01 02:00:00"),
    "batch_id": "TST-20250301-AAAAAA00",
    "file_name": "PROD_TST_FEED_20250301_AAAAAA0000.csv",
    "extract_date": dt.date(2025, 3, 1),
}


def bronze(spark: SparkSession, folder: str, table: str, rows: list[dict], defaults: dict | None = None) -> DataFrame:
    """A bronze table from partial rows; unspecified columns are null or the lineage defaults."""
    schema = feed_schema(spark, folder, table)
    base = {**LINEAGE_DEFAULTS, **(defaults or {})}
    full = [tuple({**base, **r}.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


FEEDS = ("airlines", "airports", "aircraft", "routes", "customers", "flights", "bookings", "feedback", "payment_envelopes", "baggage_lines")


def write_feeds(spark: SparkSession, schemas: str, folder: str, rows: dict[str, list[dict]]) -> str:
    """A feed folder with the given partial rows; feeds without any are empty tables."""
    for table in FEEDS:
        bronze(spark, schemas, table, rows.get(table, [])).coalesce(1).write.parquet(f"{folder}/{table}.parquet")
    return folder


def customer(key: int, day: int, email: str, **more) -> dict:
    """An acceptable customer row delivered on a day of March 2025. People and addresses are made up."""
    at = ts(f"2025-03-{day:02d} 01:00:00")
    return {"customer_id": key, "first_name": "Ann", "last_name": "Example", "email": email, "loyalty_tier": "gold",
            "created_at": at, "updated_at": at, "ingestion_timestamp": at, "extract_date": at.date(),
            "file_name": f"PROD_CRM_CUSTOMERS_202503{day:02d}_AAAAAA0000.csv", **more}


def booking(key: int, day: int, customer_id: int, **more) -> dict:
    """An acceptable booking row delivered on a day of March 2025."""
    at = ts(f"2025-03-{day:02d} 02:00:00")
    return {"booking_id": key, "booking_ref": f"REF{key:03d}", "customer_id": customer_id, "flight_id": 1, "booking_ts": at,
            "cabin_class": "economy", "fare_amount": "$10.50", "booking_status": "confirmed", "created_at": at, "updated_at": at,
            "ingestion_timestamp": at, "extract_date": at.date(), "file_name": f"PROD_PSS_BOOKINGS_202503{day:02d}_AAAAAA0000.csv", **more}


def airline(key: int, day: int, **more) -> dict:
    at = ts(f"2025-03-{day:02d} 01:10:00")
    return {"airline_id": key, "iata_code": f"A{key}", "icao_code": f"AA{key}", "airline_name": "Made Up Air", "status": "active",
            "created_at": at, "updated_at": at, "ingestion_timestamp": at, "extract_date": at.date(),
            "file_name": f"PROD_MDM_AIRLINES_202503{day:02d}_AAAAAA0000.csv", **more}
