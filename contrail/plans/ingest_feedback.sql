-- Accepted feedback rows, one per (feedback_id, extract_date).
WITH screened AS (
    SELECT *, [CAST(feedback_id AS VARCHAR), CAST(customer_id AS VARCHAR), CAST(flight_id AS VARCHAR),
               CAST(booking_id AS VARCHAR), CAST(rating AS VARCHAR), CAST(nps_score AS VARCHAR), comments,
               CAST(submitted_ts AS VARCHAR), CAST(created_at AS VARCHAR), source_system, batch_id] AS tiebreak
    FROM feedback
)
SELECT feedback_id, customer_id, flight_id, booking_id, rating, nps_score, comments,
       timezone('UTC', submitted_ts) AS submitted_ts, timezone('UTC', created_at) AS created_at,
       timezone('UTC', updated_at) AS updated_at, extract_date
FROM screened
WHERE feedback_id IS NOT NULL AND customer_id IS NOT NULL AND flight_id IS NOT NULL AND booking_id IS NOT NULL
  AND rating IS NOT NULL AND nps_score IS NOT NULL AND submitted_ts IS NOT NULL
  AND rating BETWEEN 1 AND 5 AND nps_score BETWEEN 0 AND 10
QUALIFY row_number() OVER (PARTITION BY feedback_id, extract_date ORDER BY updated_at DESC NULLS LAST,
    ingestion_timestamp DESC NULLS LAST, file_name DESC NULLS LAST, list_transform(tiebreak, lambda x: coalesce('1' || x, '0')) DESC NULLS LAST) = 1
