-- Customer history, type 2 on tier, e-mail and phone, with half-open validity.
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
), ordered AS (
    SELECT *, list_transform(tiebreak, lambda x: coalesce('1' || x, '0')) AS tb FROM customer_ok
), flagged AS (
    SELECT *, row_number() OVER w = 1
              OR c_tier IS DISTINCT FROM lag(c_tier) OVER w OR c_email IS DISTINCT FROM lag(c_email) OVER w
              OR c_phone IS DISTINCT FROM lag(c_phone) OVER w AS keep
    FROM ordered
    WINDOW w AS (PARTITION BY customer_id ORDER BY updated_at ASC NULLS FIRST, extract_date ASC NULLS FIRST,
                 ingestion_timestamp ASC NULLS FIRST, file_name ASC NULLS FIRST, tb ASC NULLS FIRST)
), kept AS (
    SELECT *, CASE WHEN row_number() OVER w = 1 THEN TIMESTAMPTZ '1900-01-01 00:00:00+00'
                   WHEN updated_at > lag(updated_at) OVER w THEN updated_at ELSE ingestion_timestamp END AS valid_from
    FROM flagged WHERE keep
    WINDOW w AS (PARTITION BY customer_id ORDER BY updated_at ASC NULLS FIRST, extract_date ASC NULLS FIRST,
                 ingestion_timestamp ASC NULLS FIRST, file_name ASC NULLS FIRST, tb ASC NULLS FIRST)
), standing AS (
    SELECT * FROM kept
    QUALIFY coalesce(min(valid_from) OVER (PARTITION BY customer_id ORDER BY updated_at ASC NULLS FIRST, extract_date ASC NULLS FIRST,
                 ingestion_timestamp ASC NULLS FIRST, file_name ASC NULLS FIRST, tb ASC NULLS FIRST
                 ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) > valid_from, TRUE)
), remaining AS (
    SELECT * FROM standing
    WINDOW w AS (PARTITION BY customer_id ORDER BY updated_at ASC NULLS FIRST, extract_date ASC NULLS FIRST,
                 ingestion_timestamp ASC NULLS FIRST, file_name ASC NULLS FIRST, tb ASC NULLS FIRST)
    QUALIFY row_number() OVER w = 1
         OR c_tier IS DISTINCT FROM lag(c_tier) OVER w OR c_email IS DISTINCT FROM lag(c_email) OVER w
         OR c_phone IS DISTINCT FROM lag(c_phone) OVER w
), closed AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY customer_id ORDER BY updated_at ASC NULLS FIRST,
               extract_date ASC NULLS FIRST, ingestion_timestamp ASC NULLS FIRST, file_name ASC NULLS FIRST,
               tb ASC NULLS FIRST) AS next_from
    FROM remaining
)
SELECT CAST(('0x' || substr(sha256(CAST(customer_id AS VARCHAR) || '|' || CAST(epoch_us(valid_from) AS VARCHAR)), 1, 15)) AS BIGINT) AS customer_sk,
       customer_id, c_first AS first_name, c_last AS last_name, c_email AS email, c_phone AS phone,
       c_dob AS date_of_birth, nationality, c_tier AS loyalty_tier, timezone('UTC', valid_from) AS valid_from,
       timezone('UTC', coalesce(next_from, TIMESTAMPTZ '9999-12-31 00:00:00+00')) AS valid_to, next_from IS NULL AS is_current
FROM closed
