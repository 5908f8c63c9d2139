-- Expected record locator of every current booking against the delivered one.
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
), digits AS (
    SELECT booking_id, c_ref, booking_id % 2176782336 AS n FROM booking_cur
), expected AS (
    SELECT booking_id, c_ref,
           array_to_string([substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789', CAST((n // CAST(pow(36, p) AS BIGINT)) % 36 AS INTEGER) + 1, 1)
                            FOR p IN [5, 4, 3, 2, 1, 0]], '') AS expected_ref
    FROM digits
)
SELECT booking_id, c_ref AS booking_ref, expected_ref, coalesce(c_ref = expected_ref, FALSE) AS matches FROM expected
