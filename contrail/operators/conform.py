"""Screening: clean each feed row to its contract and list every rejection reason.

``screen(entity, raw)`` returns one row per delivered row (payments: per
transaction, baggage: per line) with

* the cleaned contract columns,
* ``extract_date`` and the four lineage columns,
* ``reasons``: every rejection code that applies (empty when accepted),
* ``_tiebreak``: the remaining raw values as text, the last version-order key,
* ``_raw``: the values as sent, for the quarantine table.

Everything is a column expression in one projection, except two set lookups:
the e-mail owner for ``duplicate_email`` (an aggregate joined back on e-mail)
and the ids without an accepted customer for ``orphan_customer``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail import contracts
from contrail.contracts import LINEAGE
from contrail.functions import clean
from contrail.sources.tables import spread

CUSTOMER_PARTS = 32  # that the bookings of one customer are dealt into
ORDER_COLUMNS = ("updated_at", "extract_date", "ingestion_timestamp", "file_name")

# Allowed values of the enumerated contract columns, after cleaning.
AIRLINE_STATUS = ("active", "inactive")
AIRCRAFT_STATUS = ("active", "maintenance", "retired")
LOYALTY_TIERS = ("standard", "silver", "gold", "platinum")
FLIGHT_STATUS = ("arrived", "delayed", "cancelled", "diverted")
CANCELLATION_REASONS = ("weather", "mechanical", "crew", "atc", "security", "other")
BOOKING_STATUS = ("confirmed", "cancelled", "checked_in", "no_show", "refunded")
CABIN_CLASSES = ("economy", "premium_economy", "business", "first")
PAYMENT_METHODS = ("card", "wallet", "miles", "bank_transfer")
PAYMENT_STATUS = ("captured", "failed", "refunded", "pending")
BAG_STATUS = ("checked", "loaded", "claimed", "delayed", "lost")

# Rejection codes each entity defines, in the order they are reported.
REASONS = {
    "airlines": ("null_required", "bad_domain"),
    "airports": ("null_required", "bad_range"),
    "aircraft": ("null_required", "bad_range", "bad_domain"),
    "routes": ("blank_intl_flag", "null_required", "same_endpoints"),
    "customers": ("null_required", "null_email", "bad_date", "bad_domain", "duplicate_email"),
    "flights": ("null_required", "bad_domain"),
    "bookings": ("null_required", "bad_fare", "bad_domain", "orphan_customer"),
    "payments": ("null_required", "missing_transaction_ref", "type_error", "bad_domain"),
    "baggage": ("malformed_json", "null_required", "null_piece_count", "bad_domain", "type_error"),
    "customer_feedback": ("null_required", "bad_range"),
}

# Fields of a baggage line that belong to the contract or the lineage.
BAGGAGE_DECLARED = ("bagId", "pnrBookingId", "bagTag", "pieces", "weightKg", "bagStatus",
                    "createdAt", "updatedAt", "source_system", "ingestion_timestamp",
                    "batch_id", "file_name")


def _flag(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


def _any_null(*names: str) -> Column:
    cond = F.lit(False)
    for n in names:
        cond = cond | F.col(n).isNull()
    return cond


def _outside(c: Column, allowed: tuple[str, ...]) -> Column:
    """True for a non-null value outside the domain."""
    return c.isNotNull() & ~c.isin(*allowed)


def _not_in(c: Column, allowed: tuple[str, ...]) -> Column:
    """True for null or a value outside the domain (for optional enum columns)."""
    return ~F.coalesce(c.isin(*allowed), F.lit(False))


def reasons_column(rules: list[tuple[str, Column]]) -> Column:
    return F.array_distinct(F.array_compact(F.array(*[F.when(_flag(cond), F.lit(code))
                                                       for code, cond in rules])))


def evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column computed inside a one-element explode.

    A filter on the column then stays above the generator instead of being
    pushed below it with the expression inlined at every reference, so an
    expensive expression (JSON parsing, the rule set) runs once per row.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def with_reasons(df: DataFrame, rules: list[tuple[str, Column]]) -> DataFrame:
    return evaluated_once(df, "reasons", reasons_column(rules))


def _tiebreak(raw: DataFrame, exclude: tuple[str, ...] = ORDER_COLUMNS) -> Column:
    return F.array(*[F.col(c).cast("string") for c in raw.columns if c not in exclude])


def _finish(df: DataFrame, entity: str, extra: tuple[str, ...] = ()) -> DataFrame:
    names = contracts.BY_ENTITY[entity].names
    return df.select(*names, "extract_date", *LINEAGE, *extra, "reasons", "_tiebreak", "_raw")


def _prepare(raw: DataFrame) -> DataFrame:
    return raw.withColumns({
        "_raw": F.struct(*[F.col(c) for c in raw.columns]),
        "_tiebreak": _tiebreak(raw),
    })


def screen_airlines(raw: DataFrame) -> DataFrame:
    df = _prepare(raw).withColumns({
        "iata_code": clean.trim_ascii("iata_code"),
        "icao_code": clean.trim_ascii("icao_code"),
        "airline_name": clean.trim_ascii("airline_name"),
        "status": clean.fold_lower("status"),
    })
    df = with_reasons(df, [
        ("null_required", F.col("airline_id").isNull() | clean.is_blank("iata_code")
         | clean.is_blank("icao_code") | clean.is_blank("airline_name")),
        ("bad_domain", _not_in(F.col("status"), AIRLINE_STATUS)),
    ])
    return _finish(df, "airlines")


def screen_airports(raw: DataFrame) -> DataFrame:
    df = _prepare(raw).withColumns({
        "iata_code": clean.trim_ascii("iata_code"),
        "icao_code": clean.trim_ascii("icao_code"),
    })
    lat, lon = F.col("latitude"), F.col("longitude")
    df = with_reasons(df, [
        ("null_required", _any_null("airport_id", "latitude", "longitude")
         | clean.is_blank("iata_code") | clean.is_blank("icao_code")),
        ("bad_range", F.isnan(lat) | F.isnan(lon) | ~lat.between(-90, 90) | ~lon.between(-180, 180)),
    ])
    return _finish(df, "airports")


def screen_aircraft(raw: DataFrame) -> DataFrame:
    df = _prepare(raw)
    df = with_reasons(df, [
        ("null_required", _any_null("aircraft_id", "airline_id", "tail_number", "capacity", "status")),
        ("bad_range", F.col("capacity") <= 0),
        ("bad_domain", _outside(F.col("status"), AIRCRAFT_STATUS)),
    ])
    return _finish(df, "aircraft")


def screen_routes(raw: DataFrame) -> DataFrame:
    df = _prepare(raw).withColumn("is_international", clean.decode_yn("is_international"))
    df = with_reasons(df, [
        ("blank_intl_flag", F.col("is_international").isNull()),
        ("null_required", _any_null("route_id", "airline_id", "origin_airport_id", "dest_airport_id",
                                    "distance_km", "typical_duration_min")),
        ("same_endpoints", F.col("origin_airport_id") == F.col("dest_airport_id")),
    ])
    return _finish(df, "routes")


def screen_customer_rows(raw: DataFrame) -> DataFrame:
    """Customers by the rules that look at one row; ``with_email_owners`` adds ``duplicate_email``."""
    df = _prepare(raw).withColumns({
        "first_name": clean.trim_ascii("first_name"),
        "last_name": clean.trim_ascii("last_name"),
        "email": clean.fold_lower("email"),
        "phone": clean.normalize_phone("phone"),
        "_dob_text": F.col("date_of_birth"),
        "date_of_birth": clean.parse_mixed_date("date_of_birth"),
        "loyalty_tier": clean.fold_lower("loyalty_tier"),
    })
    df = with_reasons(df, [
        ("null_required", F.col("customer_id").isNull()),
        ("null_email", clean.is_blank("email")),
        ("bad_date", ~clean.is_blank("_dob_text") & F.col("date_of_birth").isNull()),
        ("bad_domain", _not_in(F.col("loyalty_tier"), LOYALTY_TIERS)),
    ])
    return _finish(df, "customers")


def email_owners(rows: DataFrame) -> DataFrame:
    """``email`` and ``owner_id``, the lowest customer id with an otherwise accepted row of that e-mail."""
    # Nearly every e-mail is another one, so gathering them before the shuffle would only fill a task's memory.
    return (rows.where((F.size("reasons") == 0) & ~clean.is_blank("email")).select("email", "customer_id").repartition("email")
            .groupBy("email").agg(F.min("customer_id").alias("owner_id")))


def with_email_owners(rows: DataFrame, owners: DataFrame) -> DataFrame:
    """Reject customer rows whose e-mail a lower id owns."""
    # Rows without an e-mail get a key that matches nothing, so they do not
    # all hash to one shuffle partition.
    join_key = F.when(~clean.is_blank("email"), F.col("email")).otherwise(
        F.concat(F.lit("\u0001"), F.coalesce(F.col("customer_id").cast("string"), F.lit(""))))
    df = (rows.withColumn("_email_key", join_key)
          .join(owners.select(F.col("email").alias("_email_key"), "owner_id"), "_email_key", "left"))
    return df.withColumn("reasons", F.when(
        _flag(F.col("customer_id") > F.col("owner_id")),
        F.array_append(F.col("reasons"), F.lit("duplicate_email"))).otherwise(F.col("reasons"))).select(*rows.columns)


def screen_customers(raw: DataFrame) -> DataFrame:
    """Customers, including ``duplicate_email``: the lowest id owning an e-mail keeps it."""
    rows = screen_customer_rows(raw)
    return with_email_owners(rows, email_owners(rows))


def flight_warnings() -> Column:
    return F.array_compact(F.array(
        F.when(_flag((F.col("status") == "delayed") & (F.col("delay_minutes") == 0)),
               F.lit("delayed_status_with_zero_delay")),
        F.when(_flag((F.col("status") == "arrived") & F.col("actual_departure_ts").isNull()),
               F.lit("arrived_flight_null_actual_departure")),
    ))


def screen_flights(raw: DataFrame) -> DataFrame:
    df = _prepare(raw).withColumns({
        "status": clean.fold_lower("status"),
        "cancellation_reason": clean.fold_lower("cancellation_reason"),
    })
    df = df.withColumn("warnings", flight_warnings())
    df = with_reasons(df, [
        ("null_required", _any_null("flight_id", "flight_number", "airline_id", "aircraft_id",
                                    "route_id", "origin_airport_id", "dest_airport_id",
                                    "scheduled_departure_ts", "scheduled_arrival_ts", "status",
                                    "delay_minutes")),
        ("bad_domain", _outside(F.col("status"), FLIGHT_STATUS)
         | _outside(F.col("cancellation_reason"), CANCELLATION_REASONS)),
    ])
    return _finish(df, "flights", extra=("warnings",))


def screen_booking_rows(raw: DataFrame) -> DataFrame:
    """Bookings by the rules that look at one row; ``screen_bookings`` adds ``orphan_customer``."""
    df = _prepare(raw).withColumns({
        "booking_ref": clean.trim_ascii("booking_ref"),
        "booking_status": clean.fold_lower("booking_status"),
        "cabin_class": clean.fold_lower("cabin_class"),
        "fare_amount": clean.parse_money("fare_amount"),
    })
    df = with_reasons(df, [
        ("null_required", _any_null("booking_id", "booking_ref", "flight_id", "booking_ts")),
        ("bad_fare", F.col("fare_amount").isNull()),
        ("bad_domain", _not_in(F.col("booking_status"), BOOKING_STATUS)
         | _not_in(F.col("cabin_class"), CABIN_CLASSES)),
    ])
    return _finish(df, "bookings")


def with_missing_customers(rows: DataFrame, ids: DataFrame, accepted_customers: DataFrame) -> DataFrame:
    """Add ``_missing`` to booking rows: their customer is null or not among the accepted ones. ``ids`` holds the rows' customers.

    Only ids without an accepted customer are joined to the bookings, each once for every part that
    the bookings of one customer are dealt into. So no task gets all bookings of a busy customer.
    """
    missing = ids.select("customer_id").distinct().join(accepted_customers.select("customer_id"), "customer_id", "left_anti")
    missing = missing.select("customer_id", F.explode(F.sequence(F.lit(0), F.lit(CUSTOMER_PARTS - 1))).alias("_part"), F.lit(True).alias("_missing"))
    part = F.pmod(F.hash("booking_id"), F.lit(CUSTOMER_PARTS))
    joined = rows.withColumn("_part", part).join(missing, ["customer_id", "_part"], "left")
    return joined.select(*rows.columns, (F.col("customer_id").isNull() | F.col("_missing").isNotNull()).alias("_missing"))


def screen_bookings(raw: DataFrame, accepted_customers: DataFrame) -> DataFrame:
    """Bookings; ``accepted_customers`` holds ``customer_id`` of accepted customer rows."""
    rows = screen_booking_rows(raw)
    orphan = F.when(F.col("_missing"), F.array_append(F.col("reasons"), F.lit("orphan_customer")))
    return (with_missing_customers(rows, raw, accepted_customers)
            .withColumn("reasons", F.coalesce(orphan, F.col("reasons"))).select(*rows.columns))


def transaction_fields(envelopes: DataFrame) -> list[str]:
    return envelopes.schema["transactions"].dataType.elementType.fieldNames()


def payment_transactions(envelopes: DataFrame) -> DataFrame:
    """One row per transaction: the envelope's typed lineage and ``tx_<field>`` text fields.

    ``inline`` yields the transaction fields as top-level columns, so later
    projections prune them like any other column.
    """
    lineage = ("file_name", "source_system", "ingestion_timestamp", "batch_id")
    fields = transaction_fields(envelopes)
    env = envelopes.select(*[F.col(c).alias("_env_" + c) for c in lineage], "extract_date", "transactions")
    flat = env.select(*[F.col("_env_" + c) for c in lineage], "extract_date", F.inline("transactions"))
    # Few envelopes hold all payments and may lie in one row group, whatever the number of splits.
    tasks = max(envelopes.rdd.getNumPartitions(), envelopes.sparkSession.sparkContext.defaultParallelism)
    # Dealt by their values: Spark would sort all of them to deal them out in turn.
    return flat.select(*[F.col("_env_" + c).alias(c) for c in lineage], "extract_date",
                       *[F.col(f).alias("tx_" + f) for f in fields]).repartition(tasks, *["tx_" + f for f in fields])


def screen_payments(envelopes: DataFrame) -> DataFrame:
    tx = payment_transactions(envelopes)
    fields = transaction_fields(envelopes)

    def t(name: str) -> Column:
        return F.col("tx_" + name)

    df = tx.withColumns({
        "_raw": F.struct("file_name", "extract_date", "source_system", "ingestion_timestamp", "batch_id",
                         F.struct(*[t(f).alias(f) for f in fields]).alias("transaction")),
        "_tiebreak": F.array(*[t(f).cast("string") for f in fields
                              if f not in ("updatedAt", "ingestion_timestamp", "file_name")]),
        "payment_id": t("paymentId").cast("bigint"),
        "booking_id": t("bookingId").cast("bigint"),
        "payment_ts": clean.parse_utc_timestamp(t("paidAt")),
        "amount": clean.parse_money(t("amount"), strip_quotes=True),
        "currency": clean.fold_upper(t("currency")),
        "method": clean.fold_lower(t("method")),
        "status": clean.fold_lower(t("status")),
        "transaction_ref": t("txnRef"),
        "created_at": clean.parse_utc_timestamp(t("createdAt")),
        "updated_at": clean.parse_utc_timestamp(t("updatedAt")),
    })
    unreadable = F.lit(False)
    for src, dst in (("amount", "amount"), ("paidAt", "payment_ts"),
                     ("createdAt", "created_at"), ("updatedAt", "updated_at")):
        unreadable = unreadable | (t(src).isNotNull() & F.col(dst).isNull())
    df = with_reasons(df, [
        ("null_required", _any_null("payment_id", "booking_id")),
        ("missing_transaction_ref", F.col("transaction_ref").isNull()),
        ("type_error", unreadable),
        ("bad_domain", _not_in(F.col("method"), PAYMENT_METHODS) | _not_in(F.col("status"), PAYMENT_STATUS)),
    ])
    return _finish(df, "payments")


def envelope_headers(envelopes: DataFrame) -> DataFrame:
    """Envelope headers with their real transaction count; empty envelopes included."""
    return envelopes.select("file_name", "extract_date", "source_system", "ingestion_timestamp",
                            "batch_id", "record_count",
                            F.coalesce(F.size("transactions"), F.lit(0)).cast("bigint").alias("transactions"))


_JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def parse_baggage_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into a text map; ``_valid`` is false unless it is one JSON object."""
    parsed = evaluated_once(spread(lines), "_fields", F.from_json("line", "map<string,string>"))
    return parsed.withColumn(
        "_valid", F.coalesce(F.trim("line").rlike(r"^\{.*\}$") & F.col("_fields").isNotNull(), F.lit(False)))


def screen_baggage(lines: DataFrame) -> DataFrame:
    df = parse_baggage_lines(lines)

    def m(name: str) -> Column:
        return F.col("_fields").getItem(name)

    df = df.withColumns({
        "_raw": F.struct("file_name", "line_number", "extract_date", "line"),
        "_tiebreak": F.array(F.col("line_number").cast("string")),
        "baggage_id": clean.cast_long_text(m("bagId")),
        "booking_id": clean.cast_long_text(m("pnrBookingId")),
        "tag_number": m("bagTag"),
        "piece_count": clean.cast_long_text(m("pieces")),
        "weight_kg": F.when(F.trim(m("weightKg")).rlike(_JSON_NUMBER), F.trim(m("weightKg")).cast("double")),
        "status": clean.fold_lower(m("bagStatus")),
        "created_at": clean.parse_utc_timestamp(m("createdAt")),
        "updated_at": clean.parse_utc_timestamp(m("updatedAt")),
        "source_system": m("source_system"),
        "ingestion_timestamp": clean.parse_utc_timestamp(m("ingestion_timestamp")),
        "batch_id": m("batch_id"),
        "residual": F.map_filter("_fields", lambda k, v: ~k.isin(*BAGGAGE_DECLARED)),
    })
    unreadable = F.lit(False)
    for src, dst in (("bagId", "baggage_id"), ("pnrBookingId", "booking_id"), ("pieces", "piece_count"),
                     ("weightKg", "weight_kg"), ("createdAt", "created_at"), ("updatedAt", "updated_at")):
        unreadable = unreadable | (m(src).isNotNull() & F.col(dst).isNull())
    checks = reasons_column([
        ("null_required", m("bagId").isNull() | m("pnrBookingId").isNull() | m("bagTag").isNull()),
        ("null_piece_count", m("pieces").isNull()),
        ("bad_domain", _not_in(F.col("status"), BAG_STATUS)),
        ("type_error", unreadable),
    ])
    df = evaluated_once(df, "reasons", F.when(F.col("_valid"), checks).otherwise(F.array(F.lit("malformed_json"))))
    return _finish(df, "baggage", extra=("residual", "line_number"))


def screen_feedback(raw: DataFrame) -> DataFrame:
    df = _prepare(raw)
    df = with_reasons(df, [
        ("null_required", _any_null("feedback_id", "customer_id", "flight_id", "booking_id", "rating",
                                    "nps_score", "submitted_ts")),
        ("bad_range", ~F.col("rating").between(1, 5) | ~F.col("nps_score").between(0, 10)),
    ])
    return _finish(df, "customer_feedback")


SCREENS = {
    "airlines": screen_airlines,
    "airports": screen_airports,
    "aircraft": screen_aircraft,
    "routes": screen_routes,
    "customers": screen_customers,
    "flights": screen_flights,
    "payments": screen_payments,
    "baggage": screen_baggage,
    "customer_feedback": screen_feedback,
}


def accepted(screened: DataFrame) -> DataFrame:
    return screened.where(F.size("reasons") == 0)


def rejected(screened: DataFrame) -> DataFrame:
    return screened.where(F.size("reasons") > 0)
