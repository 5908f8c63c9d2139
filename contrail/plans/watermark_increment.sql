-- Raw booking rows changed after the watermark, with the next watermark.
WITH inc AS (SELECT * FROM bookings WHERE updated_at > TIMESTAMPTZ '2025-04-01 00:00:00+00')
SELECT booking_id, booking_ref, customer_id, flight_id, timezone('UTC', booking_ts) AS booking_ts, cabin_class,
       seat_number, fare_amount, booking_status, timezone('UTC', created_at) AS created_at,
       timezone('UTC', updated_at) AS updated_at, extract_date, source_system,
       timezone('UTC', ingestion_timestamp) AS ingestion_timestamp, batch_id, file_name,
       timezone('UTC', coalesce((SELECT max(updated_at) FROM inc), TIMESTAMPTZ '2025-04-01 00:00:00+00')) AS next_watermark
FROM inc
