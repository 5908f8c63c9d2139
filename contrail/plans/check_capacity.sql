-- Flights holding more current bookings than their aircraft's seats.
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
), screened AS (
    SELECT *, lower(trim(status)) AS c_status, lower(trim(cancellation_reason)) AS c_reason,
           [CAST(flight_id AS VARCHAR), flight_number, CAST(airline_id AS VARCHAR), CAST(aircraft_id AS VARCHAR),
            CAST(route_id AS VARCHAR), CAST(origin_airport_id AS VARCHAR), CAST(dest_airport_id AS VARCHAR),
            CAST(scheduled_departure_ts AS VARCHAR), CAST(scheduled_arrival_ts AS VARCHAR),
            CAST(actual_departure_ts AS VARCHAR), CAST(actual_arrival_ts AS VARCHAR), status,
            CAST(delay_minutes AS VARCHAR), cancellation_reason, CAST(distance_km AS VARCHAR),
            CAST(created_at AS VARCHAR), source_system, batch_id] AS tiebreak
    FROM flights
), accepted AS (
    SELECT * FROM screened
    WHERE flight_id IS NOT NULL AND flight_number IS NOT NULL AND airline_id IS NOT NULL
      AND aircraft_id IS NOT NULL AND route_id IS NOT NULL AND origin_airport_id IS NOT NULL
      AND dest_airport_id IS NOT NULL AND scheduled_departure_ts IS NOT NULL
      AND scheduled_arrival_ts IS NOT NULL AND status IS NOT NULL AND delay_minutes IS NOT NULL
      AND c_status IN ('arrived', 'delayed', 'cancelled', 'diverted')
      AND (c_reason IS NULL OR c_reason IN ('weather', 'mechanical', 'crew', 'atc', 'security', 'other'))
), cur AS (
    SELECT * FROM accepted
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
), per_flight AS (
    SELECT flight_id, count(*) AS n FROM booking_cur GROUP BY flight_id
)
SELECT f.flight_id, f.aircraft_id, CAST(p.n AS BIGINT) AS bookings, a.capacity, CAST(p.n - a.capacity AS BIGINT) AS excess
FROM per_flight p JOIN cur f ON f.flight_id = p.flight_id JOIN a_cur a ON f.aircraft_id = a.aircraft_id
WHERE p.n > a.capacity
