-- Accepted customer rows, cleaned, one per (customer_id, extract_date).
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
)
SELECT customer_id, c_first AS first_name, c_last AS last_name, c_email AS email, c_phone AS phone,
       c_dob AS date_of_birth, nationality, c_tier AS loyalty_tier, timezone('UTC', created_at) AS created_at,
       timezone('UTC', updated_at) AS updated_at, extract_date
FROM customer_ok
QUALIFY row_number() OVER (PARTITION BY customer_id, extract_date ORDER BY updated_at DESC NULLS LAST,
    ingestion_timestamp DESC NULLS LAST, file_name DESC NULLS LAST, list_transform(tiebreak, lambda x: coalesce('1' || x, '0')) DESC NULLS LAST) = 1
