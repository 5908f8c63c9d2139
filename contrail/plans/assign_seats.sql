-- Seats in booking-id order within each flight, six per row.
WITH customer_screen AS (
    SELECT *, trim(first_name, ' ') AS c_first, trim(last_name, ' ') AS c_last, lower(trim(email, ' ')) AS c_email,
           replace(replace(phone, '-', ''), ' ', '') AS c_phone, lower(trim(loyalty_tier, ' ')) AS c_tier,
           CASE WHEN regexp_full_match(trim(date_of_birth, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(trim(date_of_birth, ' '), '%Y-%m-%d') AS DATE)
                WHEN regexp_full_match(trim(date_of_birth, ' '), '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                THEN CAST(try_strptime(trim(date_of_birth, ' '), '%m/%d/%Y') AS DATE) END AS c_dob,
           [CAST(customer_id AS VARCHAR), first_name, last_name, email, phone, date_of_birth, nationality,
            loyalty_tier, CAST(created_at AS VARCHAR), source_system, batch_id] AS tiebreak
    FROM customers
), customer_base AS (
    SELECT *, customer_id IS NULL OR c_email IS NULL OR trim(c_email, ' ') = ''
              OR (coalesce(trim(date_of_birth, ' '), '') <> '' AND c_dob IS NULL)
              OR coalesce(c_tier NOT IN ('standard', 'silver', 'gold', 'platinum'), TRUE) AS base_rejected
    FROM customer_screen
), email_owner AS (
    SELECT c_email, min(customer_id) AS owner_id FROM customer_base
    WHERE NOT base_rejected GROUP BY c_email
), customer_ok AS (
    SELECT b.* FROM customer_base b LEFT JOIN email_owner o ON b.c_email = o.c_email
    WHERE NOT b.base_rejected AND NOT coalesce(b.customer_id > o.owner_id, FALSE)
), booking_screen AS (
    SELECT *, trim(booking_ref, ' ') AS c_ref, lower(trim(booking_status, ' ')) AS c_status,
           lower(trim(cabin_class, ' ')) AS c_cabin,
           CASE WHEN regexp_full_match(regexp_replace(trim(fare_amount, ' '), '^\$', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                THEN CAST(regexp_replace(trim(fare_amount, ' '), '^\$', '') AS DOUBLE) END AS c_fare,
           [CAST(booking_id AS VARCHAR), booking_ref, CAST(customer_id AS VARCHAR), CAST(flight_id AS VARCHAR),
            CAST(booking_ts AS VARCHAR), cabin_class, seat_number, fare_amount, booking_status,
            CAST(created_at AS VARCHAR), source_system, batch_id] AS tiebreak
    FROM bookings
), booking_ok AS (
    SELECT * FROM booking_screen
    WHERE booking_id IS NOT NULL AND booking_ref IS NOT NULL AND flight_id IS NOT NULL AND booking_ts IS NOT NULL
      AND c_fare IS NOT NULL
      AND c_status IN ('confirmed', 'cancelled', 'checked_in', 'no_show', 'refunded')
      AND c_cabin IN ('economy', 'premium_economy', 'business', 'first')
      AND customer_id IN (SELECT customer_id FROM customer_ok)
), booking_cur AS (
    SELECT * FROM booking_ok
    QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY updated_at DESC NULLS LAST,
        extract_date DESC NULLS LAST, ingestion_timestamp DESC NULLS LAST, file_name DESC NULLS LAST,
        list_transform(tiebreak, lambda x: coalesce('1' || x, '0')) DESC NULLS LAST) = 1
), tx AS (
    SELECT e.file_name AS env_file, e.extract_date, e.ingestion_timestamp AS env_ingested, unnest(e.transactions) AS t
    FROM payment_envelopes e
), pay_screen AS (
    SELECT env_file, extract_date, env_ingested, t.paymentId AS payment_id, t.bookingId AS booking_id,
           regexp_replace(regexp_replace(trim(t.amount, ' '), '^"(.*)"$', '\1'), '^\$', '') AS amt_text,
           t.amount AS raw_amount, t.paidAt AS raw_paid, t.createdAt AS raw_created, t.updatedAt AS raw_updated,
           upper(trim(t.currency, ' ')) AS currency, lower(trim(t.method, ' ')) AS method,
           lower(trim(t.status, ' ')) AS status, t.txnRef AS txn_ref,
           CASE WHEN regexp_full_match(trim(t.paidAt, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:?[0-9]{2})?') THEN try_cast(CASE WHEN regexp_matches(trim(t.paidAt, ' '), '(Z|[+-][0-9]{2}:?[0-9]{2})$') THEN trim(t.paidAt, ' ') ELSE trim(t.paidAt, ' ') || 'Z' END AS TIMESTAMPTZ) END AS payment_ts,
           CASE WHEN regexp_full_match(trim(t.createdAt, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:?[0-9]{2})?') THEN try_cast(CASE WHEN regexp_matches(trim(t.createdAt, ' '), '(Z|[+-][0-9]{2}:?[0-9]{2})$') THEN trim(t.createdAt, ' ') ELSE trim(t.createdAt, ' ') || 'Z' END AS TIMESTAMPTZ) END AS created_ts,
           CASE WHEN regexp_full_match(trim(t.updatedAt, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:?[0-9]{2})?') THEN try_cast(CASE WHEN regexp_matches(trim(t.updatedAt, ' '), '(Z|[+-][0-9]{2}:?[0-9]{2})$') THEN trim(t.updatedAt, ' ') ELSE trim(t.updatedAt, ' ') || 'Z' END AS TIMESTAMPTZ) END AS updated_ts,
           [CAST(t.paymentId AS VARCHAR), CAST(t.bookingId AS VARCHAR), t.paidAt, t.amount, t.currency, t.method,
            t.status, t.txnRef, t.createdAt, t.source_system, t.batch_id] AS tiebreak
    FROM tx
), pay_parsed AS (
    SELECT *, CASE WHEN regexp_full_match(amt_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(amt_text AS DOUBLE) END AS amount
    FROM pay_screen
), pay_ok AS (
    SELECT * FROM pay_parsed
    WHERE payment_id IS NOT NULL AND booking_id IS NOT NULL AND txn_ref IS NOT NULL
      AND NOT (raw_amount IS NOT NULL AND amount IS NULL) AND NOT (raw_paid IS NOT NULL AND payment_ts IS NULL)
      AND NOT (raw_created IS NOT NULL AND created_ts IS NULL) AND NOT (raw_updated IS NOT NULL AND updated_ts IS NULL)
      AND method IN ('card', 'wallet', 'miles', 'bank_transfer') AND status IN ('captured', 'failed', 'refunded', 'pending')
), pay_cur AS (
    SELECT * FROM pay_ok
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY updated_ts DESC NULLS LAST, extract_date DESC NULLS LAST,
        env_ingested DESC NULLS LAST, env_file DESC NULLS LAST,
        list_transform(tiebreak, lambda x: coalesce('1' || x, '0')) DESC NULLS LAST) = 1
), f_screened AS (
    SELECT *, lower(trim(status)) AS c_status, lower(trim(cancellation_reason)) AS c_reason,
           [CAST(flight_id AS VARCHAR), flight_number, CAST(airline_id AS VARCHAR), CAST(aircraft_id AS VARCHAR),
            CAST(route_id AS VARCHAR), CAST(origin_airport_id AS VARCHAR), CAST(dest_airport_id AS VARCHAR),
            CAST(scheduled_departure_ts AS VARCHAR), CAST(scheduled_arrival_ts AS VARCHAR),
            CAST(actual_departure_ts AS VARCHAR), CAST(actual_arrival_ts AS VARCHAR), status,
            CAST(delay_minutes AS VARCHAR), cancellation_reason, CAST(distance_km AS VARCHAR),
            CAST(created_at AS VARCHAR), source_system, batch_id] AS tiebreak
    FROM flights
), f_accepted AS (
    SELECT * FROM f_screened
    WHERE flight_id IS NOT NULL AND flight_number IS NOT NULL AND airline_id IS NOT NULL
      AND aircraft_id IS NOT NULL AND route_id IS NOT NULL AND origin_airport_id IS NOT NULL
      AND dest_airport_id IS NOT NULL AND scheduled_departure_ts IS NOT NULL
      AND scheduled_arrival_ts IS NOT NULL AND status IS NOT NULL AND delay_minutes IS NOT NULL
      AND c_status IN ('arrived', 'delayed', 'cancelled', 'diverted')
      AND (c_reason IS NULL OR c_reason IN ('weather', 'mechanical', 'crew', 'atc', 'security', 'other'))
), f_cur AS (
    SELECT * FROM f_accepted
    QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY updated_at DESC NULLS LAST,
        extract_date DESC NULLS LAST, ingestion_timestamp DESC NULLS LAST, file_name DESC NULLS LAST,
        list_transform(tiebreak, lambda x: coalesce('1' || x, '0')) DESC NULLS LAST) = 1
), a_screened AS (
    SELECT *, [CAST(aircraft_id AS VARCHAR), CAST(airline_id AS VARCHAR), tail_number, manufacturer, model,
               CAST(capacity AS VARCHAR), CAST(manufacture_year AS VARCHAR), status, CAST(created_at AS VARCHAR),
               source_system, batch_id] AS tiebreak
    FROM aircraft
), a_accepted AS (
    SELECT * FROM a_screened
    WHERE aircraft_id IS NOT NULL AND airline_id IS NOT NULL AND tail_number IS NOT NULL AND capacity IS NOT NULL
      AND status IS NOT NULL AND capacity > 0 AND status IN ('active', 'maintenance', 'retired')
), a_newest AS (
    SELECT DISTINCT aircraft_id FROM aircraft WHERE extract_date = (SELECT max(extract_date) FROM aircraft)
), a_cur AS (
    SELECT * FROM a_accepted WHERE aircraft_id IN (SELECT aircraft_id FROM a_newest)
    QUALIFY row_number() OVER (PARTITION BY aircraft_id ORDER BY updated_at DESC NULLS LAST,
        extract_date DESC NULLS LAST, ingestion_timestamp DESC NULLS LAST, file_name DESC NULLS LAST,
        list_transform(tiebreak, lambda x: coalesce('1' || x, '0')) DESC NULLS LAST) = 1
), objects AS (
    SELECT file_name, line_number, extract_date, line FROM baggage_lines
    WHERE json_valid(line) AND json_type(line) = 'OBJECT'
), fields AS (
    SELECT *, json_extract_string(line, '$.bagId') AS f_id, json_extract_string(line, '$.pnrBookingId') AS f_booking,
           json_extract_string(line, '$.bagTag') AS f_tag, json_extract_string(line, '$.pieces') AS f_pieces,
           json_extract_string(line, '$.weightKg') AS f_weight, json_extract_string(line, '$.bagStatus') AS f_status,
           json_extract_string(line, '$.createdAt') AS f_created, json_extract_string(line, '$.updatedAt') AS f_updated,
           json_extract_string(line, '$.ingestion_timestamp') AS f_ingested
    FROM objects
), typed AS (
    SELECT *, CASE WHEN regexp_full_match(regexp_replace(trim(f_id, ' '), '\.0+$', ''), '[+-]?[0-9]{1,18}') THEN CAST(regexp_replace(trim(f_id, ' '), '\.0+$', '') AS BIGINT) END AS baggage_id, CASE WHEN regexp_full_match(regexp_replace(trim(f_booking, ' '), '\.0+$', ''), '[+-]?[0-9]{1,18}') THEN CAST(regexp_replace(trim(f_booking, ' '), '\.0+$', '') AS BIGINT) END AS booking_id, CASE WHEN regexp_full_match(regexp_replace(trim(f_pieces, ' '), '\.0+$', ''), '[+-]?[0-9]{1,18}') THEN CAST(regexp_replace(trim(f_pieces, ' '), '\.0+$', '') AS BIGINT) END AS piece_count,
           CASE WHEN regexp_full_match(trim(f_weight, ' '), '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                THEN CAST(trim(f_weight, ' ') AS DOUBLE) END AS weight_kg,
           lower(trim(f_status, ' ')) AS status,
           CASE WHEN regexp_full_match(trim(f_created, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:?[0-9]{2})?') THEN try_cast(CASE WHEN regexp_matches(trim(f_created, ' '), '(Z|[+-][0-9]{2}:?[0-9]{2})$') THEN trim(f_created, ' ') ELSE trim(f_created, ' ') || 'Z' END AS TIMESTAMPTZ) END AS created_ts, CASE WHEN regexp_full_match(trim(f_updated, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:?[0-9]{2})?') THEN try_cast(CASE WHEN regexp_matches(trim(f_updated, ' '), '(Z|[+-][0-9]{2}:?[0-9]{2})$') THEN trim(f_updated, ' ') ELSE trim(f_updated, ' ') || 'Z' END AS TIMESTAMPTZ) END AS updated_ts, CASE WHEN regexp_full_match(trim(f_ingested, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:?[0-9]{2})?') THEN try_cast(CASE WHEN regexp_matches(trim(f_ingested, ' '), '(Z|[+-][0-9]{2}:?[0-9]{2})$') THEN trim(f_ingested, ' ') ELSE trim(f_ingested, ' ') || 'Z' END AS TIMESTAMPTZ) END AS ingested_ts,
           map_from_entries([{'k': k, 'v': json_extract_string(line, '$."' || k || '"')} FOR k IN json_keys(line)
                             IF k NOT IN ('bagId', 'pnrBookingId', 'bagTag', 'pieces', 'weightKg', 'bagStatus',
                                          'createdAt', 'updatedAt', 'source_system', 'ingestion_timestamp',
                                          'batch_id', 'file_name')]) AS residual
    FROM fields
), bag_cur AS (
    SELECT * FROM typed
    WHERE f_id IS NOT NULL AND f_booking IS NOT NULL AND f_tag IS NOT NULL AND f_pieces IS NOT NULL
  AND status IN ('checked', 'loaded', 'claimed', 'delayed', 'lost')
  AND NOT (f_id IS NOT NULL AND baggage_id IS NULL) AND NOT (f_booking IS NOT NULL AND booking_id IS NULL)
  AND NOT (f_pieces IS NOT NULL AND piece_count IS NULL) AND NOT (f_weight IS NOT NULL AND weight_kg IS NULL)
  AND NOT (f_created IS NOT NULL AND created_ts IS NULL) AND NOT (f_updated IS NOT NULL AND updated_ts IS NULL)
      AND NOT (f_updated IS NOT NULL AND updated_ts IS NULL)
    QUALIFY row_number() OVER (PARTITION BY baggage_id ORDER BY updated_ts DESC NULLS LAST, extract_date DESC NULLS LAST,
        ingested_ts DESC NULLS LAST, file_name DESC NULLS LAST, CAST(line_number AS VARCHAR) DESC NULLS LAST) = 1
), fb_screened AS (
    SELECT *, [CAST(feedback_id AS VARCHAR), CAST(customer_id AS VARCHAR), CAST(flight_id AS VARCHAR),
               CAST(booking_id AS VARCHAR), CAST(rating AS VARCHAR), CAST(nps_score AS VARCHAR), comments,
               CAST(submitted_ts AS VARCHAR), CAST(created_at AS VARCHAR), source_system, batch_id] AS tiebreak
    FROM feedback
), fb_cur AS (
    SELECT * FROM fb_screened
    WHERE feedback_id IS NOT NULL AND customer_id IS NOT NULL AND flight_id IS NOT NULL AND booking_id IS NOT NULL
      AND rating IS NOT NULL AND nps_score IS NOT NULL AND submitted_ts IS NOT NULL
      AND rating BETWEEN 1 AND 5 AND nps_score BETWEEN 0 AND 10
    QUALIFY row_number() OVER (PARTITION BY feedback_id ORDER BY updated_at DESC NULLS LAST, extract_date DESC NULLS LAST,
        ingestion_timestamp DESC NULLS LAST, file_name DESC NULLS LAST,
        list_transform(tiebreak, lambda x: coalesce('1' || x, '0')) DESC NULLS LAST) = 1
), cust_cur AS (
    SELECT * FROM customer_ok
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST, extract_date DESC NULLS LAST,
        ingestion_timestamp DESC NULLS LAST, file_name DESC NULLS LAST,
        list_transform(tiebreak, lambda x: coalesce('1' || x, '0')) DESC NULLS LAST) = 1
), airlines_screened AS (
    SELECT *, [CAST(airline_id AS VARCHAR), iata_code, icao_code, airline_name, country, alliance, headquarters_city, CAST(founded_year AS VARCHAR), status, CAST(created_at AS VARCHAR), source_system, batch_id] AS tiebreak FROM airlines
), airlines_cur AS (
    SELECT * FROM airlines_screened
    WHERE airline_id IS NOT NULL AND coalesce(trim(iata_code, ' '), '') <> '' AND coalesce(trim(icao_code, ' '), '') <> '' AND coalesce(trim(airline_name, ' '), '') <> '' AND lower(trim(status, ' ')) IN ('active', 'inactive')
      AND airline_id IN (SELECT airline_id FROM airlines WHERE extract_date = (SELECT max(extract_date) FROM airlines))
    QUALIFY row_number() OVER (PARTITION BY airline_id ORDER BY updated_at DESC NULLS LAST, extract_date DESC NULLS LAST,
        ingestion_timestamp DESC NULLS LAST, file_name DESC NULLS LAST,
        list_transform(tiebreak, lambda x: coalesce('1' || x, '0')) DESC NULLS LAST) = 1
), airports_screened AS (
    SELECT *, [CAST(airport_id AS VARCHAR), iata_code, icao_code, airport_name, city, country, region, timezone, CAST(latitude AS VARCHAR), CAST(longitude AS VARCHAR), CAST(created_at AS VARCHAR), source_system, batch_id] AS tiebreak FROM airports
), airports_cur AS (
    SELECT * FROM airports_screened
    WHERE airport_id IS NOT NULL AND coalesce(trim(iata_code, ' '), '') <> '' AND coalesce(trim(icao_code, ' '), '') <> '' AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT isnan(latitude) AND NOT isnan(longitude)
      AND airport_id IN (SELECT airport_id FROM airports WHERE extract_date = (SELECT max(extract_date) FROM airports))
    QUALIFY row_number() OVER (PARTITION BY airport_id ORDER BY updated_at DESC NULLS LAST, extract_date DESC NULLS LAST,
        ingestion_timestamp DESC NULLS LAST, file_name DESC NULLS LAST,
        list_transform(tiebreak, lambda x: coalesce('1' || x, '0')) DESC NULLS LAST) = 1
), routes_screened AS (
    SELECT *, [CAST(route_id AS VARCHAR), CAST(airline_id AS VARCHAR), CAST(origin_airport_id AS VARCHAR), CAST(dest_airport_id AS VARCHAR), CAST(distance_km AS VARCHAR), CAST(typical_duration_min AS VARCHAR), is_international, CAST(created_at AS VARCHAR), source_system, batch_id] AS tiebreak FROM routes
), routes_cur AS (
    SELECT * FROM routes_screened
    WHERE trim(is_international, ' ') IN ('Y', 'N') AND route_id IS NOT NULL AND airline_id IS NOT NULL AND origin_airport_id IS NOT NULL AND dest_airport_id IS NOT NULL AND distance_km IS NOT NULL AND typical_duration_min IS NOT NULL AND origin_airport_id IS DISTINCT FROM dest_airport_id
      AND route_id IN (SELECT route_id FROM routes WHERE extract_date = (SELECT max(extract_date) FROM routes))
    QUALIFY row_number() OVER (PARTITION BY route_id ORDER BY updated_at DESC NULLS LAST, extract_date DESC NULLS LAST,
        ingestion_timestamp DESC NULLS LAST, file_name DESC NULLS LAST,
        list_transform(tiebreak, lambda x: coalesce('1' || x, '0')) DESC NULLS LAST) = 1
)
, ranked AS (
    SELECT booking_id, flight_id, seat_number, row_number() OVER (PARTITION BY flight_id ORDER BY booking_id) - 1 AS k
    FROM booking_cur
)
SELECT booking_id, flight_id, CAST(k AS BIGINT) AS ordinal,
       CAST(k // 6 + 1 AS VARCHAR) || substr('ABCDEF', CAST(k % 6 AS INTEGER) + 1, 1) AS assigned_seat, seat_number,
       coalesce(seat_number = CAST(k // 6 + 1 AS VARCHAR) || substr('ABCDEF', CAST(k % 6 AS INTEGER) + 1, 1), FALSE) AS matches
FROM ranked
