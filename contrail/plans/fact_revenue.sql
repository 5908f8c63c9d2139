-- Revenue fact: one row per current payment, the booking as a degenerate dimension.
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
)
SELECT p.payment_id, p.booking_id, b.flight_id, b.c_cabin AS cabin_class,
       CAST(strftime(timezone('UTC', p.payment_ts), '%Y%m%d') AS INTEGER) AS payment_date_key,
       timezone('UTC', p.payment_ts) AS payment_ts, p.amount, p.currency, p.method, p.status,
       p.txn_ref AS transaction_ref,
       CASE WHEN p.status = 'captured' THEN p.amount ELSE 0.0 END AS captured_amount,
       CASE WHEN p.status = 'refunded' THEN p.amount ELSE 0.0 END AS refunded_amount
FROM pay_cur p LEFT JOIN booking_cur b ON p.booking_id = b.booking_id
