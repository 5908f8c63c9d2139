"""Typed contracts of the ten airline entities and the source-system catalog.

A contract fixes the lake column names, their Spark types and order, the
natural key, and the names each source system uses on the wire. Spark does
not enforce keys or domains; the screening rules in ``operators.conform`` do.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

LINEAGE = ("source_system", "ingestion_timestamp", "batch_id", "file_name")

_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
}


@dataclass(frozen=True)
class Contract:
    entity: str
    key: str
    columns: tuple[tuple[str, str], ...]
    table: str
    wire: dict[str, str] = field(default_factory=dict)

    @property
    def names(self) -> list[str]:
        return [name for name, _ in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(n, _TYPES[t], True) for n, t in self.columns])

    def type_of(self, name: str) -> str:
        return dict(self.columns)[name]


_AUDIT = (("created_at", "timestamp"), ("updated_at", "timestamp"))

AIRLINES = Contract(
    "airlines", "airline_id",
    (("airline_id", "bigint"), ("iata_code", "string"), ("icao_code", "string"),
     ("airline_name", "string"), ("country", "string"), ("alliance", "string"),
     ("headquarters_city", "string"), ("founded_year", "bigint"), ("status", "string")) + _AUDIT,
    table="airlines",
    # Master-data CSV header names.
    wire={"iata_code": "iata", "icao_code": "icao", "airline_name": "name", "headquarters_city": "hq_city"},
)
AIRPORTS = Contract(
    "airports", "airport_id",
    (("airport_id", "bigint"), ("iata_code", "string"), ("icao_code", "string"),
     ("airport_name", "string"), ("city", "string"), ("country", "string"), ("region", "string"),
     ("timezone", "string"), ("latitude", "double"), ("longitude", "double")) + _AUDIT,
    table="airports",
    # Master-data CSV header names.
    wire={"iata_code": "iata", "icao_code": "icao", "airport_name": "name", "timezone": "tz",
          "latitude": "lat", "longitude": "lon"},
)
AIRCRAFT = Contract(
    "aircraft", "aircraft_id",
    (("aircraft_id", "bigint"), ("airline_id", "bigint"), ("tail_number", "string"),
     ("manufacturer", "string"), ("model", "string"), ("capacity", "bigint"),
     ("manufacture_year", "bigint"), ("status", "string")) + _AUDIT,
    table="aircraft",
)
ROUTES = Contract(
    "routes", "route_id",
    (("route_id", "bigint"), ("airline_id", "bigint"), ("origin_airport_id", "bigint"),
     ("dest_airport_id", "bigint"), ("distance_km", "double"), ("typical_duration_min", "bigint"),
     ("is_international", "boolean")) + _AUDIT,
    table="routes",
    # Master-data CSV header names.
    wire={"route_id": "ROUTE_ID", "airline_id": "AL_ID", "origin_airport_id": "ORIG_ID",
          "dest_airport_id": "DEST_ID", "distance_km": "DIST_KM", "typical_duration_min": "BLOCK_MIN",
          "is_international": "INTL_FLAG", "created_at": "CREATED_AT", "updated_at": "UPDATED_AT"},
)
CUSTOMERS = Contract(
    "customers", "customer_id",
    (("customer_id", "bigint"), ("first_name", "string"), ("last_name", "string"),
     ("email", "string"), ("phone", "string"), ("date_of_birth", "date"),
     ("nationality", "string"), ("loyalty_tier", "string")) + _AUDIT,
    table="customers",
    # Customer-system CSV header names.
    wire={"customer_id": "CustomerID", "first_name": "FirstName", "last_name": "LastName",
          "email": "Email", "phone": "Phone", "date_of_birth": "DOB", "nationality": "Nationality",
          "loyalty_tier": "LoyaltyTier", "created_at": "CreatedAt", "updated_at": "UpdatedAt"},
)
FLIGHTS = Contract(
    "flights", "flight_id",
    (("flight_id", "bigint"), ("flight_number", "string"), ("airline_id", "bigint"),
     ("aircraft_id", "bigint"), ("route_id", "bigint"), ("origin_airport_id", "bigint"),
     ("dest_airport_id", "bigint"), ("scheduled_departure_ts", "timestamp"),
     ("scheduled_arrival_ts", "timestamp"), ("actual_departure_ts", "timestamp"),
     ("actual_arrival_ts", "timestamp"), ("status", "string"), ("delay_minutes", "bigint"),
     ("cancellation_reason", "string"), ("distance_km", "double")) + _AUDIT,
    table="flights",
    # Flight-operations Parquet field names.
    wire={"flight_id": "FLIGHT_ID", "flight_number": "FLIGHT_NO", "airline_id": "CARRIER_ID",
          "aircraft_id": "TAIL_AC_ID", "route_id": "ROUTE_ID", "origin_airport_id": "ORIG_AIRPORT_ID",
          "dest_airport_id": "DEST_AIRPORT_ID", "scheduled_departure_ts": "SKD_DEP_UTC",
          "scheduled_arrival_ts": "SKD_ARR_UTC", "actual_departure_ts": "ACT_DEP_UTC",
          "actual_arrival_ts": "ACT_ARR_UTC", "status": "FLT_STATUS", "delay_minutes": "DELAY_MIN",
          "cancellation_reason": "CXL_REASON", "distance_km": "DIST_KM", "created_at": "CREATED_TS",
          "updated_at": "UPDATED_TS"},
)
BOOKINGS = Contract(
    "bookings", "booking_id",
    (("booking_id", "bigint"), ("booking_ref", "string"), ("customer_id", "bigint"),
     ("flight_id", "bigint"), ("booking_ts", "timestamp"), ("cabin_class", "string"),
     ("seat_number", "string"), ("fare_amount", "double"), ("booking_status", "string")) + _AUDIT,
    table="bookings",
    # Reservation-system CSV header names, in file order.
    wire={"booking_id": "BOOKING_ID", "booking_ref": "PNR", "customer_id": "PAX_ID",
          "flight_id": "FLT_ID", "booking_ts": "BOOKED_AT", "cabin_class": "CABIN",
          "seat_number": "SEAT", "fare_amount": "FARE_USD", "booking_status": "PNR_STATUS",
          "created_at": "CREATED_AT", "updated_at": "UPDATED_AT"},
)
PAYMENTS = Contract(
    "payments", "payment_id",
    (("payment_id", "bigint"), ("booking_id", "bigint"), ("payment_ts", "timestamp"),
     ("amount", "double"), ("currency", "string"), ("method", "string"), ("status", "string"),
     ("transaction_ref", "string")) + _AUDIT,
    table="payment_envelopes",
    # Settlement-envelope transaction field names.
    wire={"payment_id": "paymentId", "booking_id": "bookingId", "payment_ts": "paidAt",
          "amount": "amount", "currency": "currency", "method": "method", "status": "status",
          "transaction_ref": "txnRef", "created_at": "createdAt", "updated_at": "updatedAt"},
)
BAGGAGE = Contract(
    "baggage", "baggage_id",
    (("baggage_id", "bigint"), ("booking_id", "bigint"), ("tag_number", "string"),
     ("piece_count", "bigint"), ("weight_kg", "double"), ("status", "string")) + _AUDIT,
    table="baggage_lines",
    # Flight-operations JSON-lines field names.
    wire={"baggage_id": "bagId", "booking_id": "pnrBookingId", "tag_number": "bagTag",
          "piece_count": "pieces", "weight_kg": "weightKg", "status": "bagStatus",
          "created_at": "createdAt", "updated_at": "updatedAt"},
)
FEEDBACK = Contract(
    "customer_feedback", "feedback_id",
    (("feedback_id", "bigint"), ("customer_id", "bigint"), ("flight_id", "bigint"),
     ("booking_id", "bigint"), ("rating", "bigint"), ("nps_score", "bigint"),
     ("comments", "string"), ("submitted_ts", "timestamp")) + _AUDIT,
    table="feedback",
    # Customer-system JSON array field names.
    wire={"feedback_id": "feedbackId", "customer_id": "customerId", "flight_id": "flightId",
          "booking_id": "bookingId", "rating": "rating", "nps_score": "nps",
          "comments": "comments", "submitted_ts": "submittedAt", "created_at": "createdAt",
          "updated_at": "updatedAt"},
)

# Foreign-key order, which is also the load order.
ALL = (AIRLINES, AIRPORTS, AIRCRAFT, ROUTES, CUSTOMERS, FLIGHTS, BOOKINGS, PAYMENTS, BAGGAGE, FEEDBACK)
BY_ENTITY = {c.entity: c for c in ALL}
MASTER_DATA = ("airlines", "airports", "aircraft", "routes")

# Source systems: folder code, source_system value, daily landing time (UTC).
SYSTEMS = {
    "mdm": ("master_data", "01:10"),
    "crm": ("customer", "01:45"),
    "fos": ("flight_ops", "02:15"),
    "pss": ("booking", "02:40"),
    "pay": ("payment", "03:05"),
}

# Feed token in an extract file name -> (entity, format, json style, system code).
FEED_TOKENS = {
    "AIRLINES": ("airlines", "csv", None, "mdm"),
    "AIRPORTS": ("airports", "csv", None, "mdm"),
    "ROUTES": ("routes", "csv", None, "mdm"),
    "AIRCRAFT": ("aircraft", "parquet", None, "mdm"),
    "CUSTOMERS": ("customers", "csv", None, "crm"),
    "FEEDBACK": ("customer_feedback", "json", "records", "crm"),
    "FLIGHTS": ("flights", "parquet", None, "fos"),
    "BAGGAGE": ("baggage", "jsonl", "ndjson", "fos"),
    "BOOKINGS": ("bookings", "csv", None, "pss"),
    "SETTLEMENT": ("payments", "json", "envelope", "pay"),
}

# Which systems deliver which entities (the tables each system's landing time covers).
SYSTEM_ENTITIES = {
    "mdm": ("airlines", "airports", "aircraft", "routes"),
    "crm": ("customers", "customer_feedback"),
    "fos": ("flights", "baggage"),
    "pss": ("bookings",),
    "pay": ("payments",),
}
