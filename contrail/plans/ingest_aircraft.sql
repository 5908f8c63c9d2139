-- Accepted aircraft rows, one per (aircraft_id, extract_date).
WITH screened AS (
    SELECT *, [CAST(aircraft_id AS VARCHAR), CAST(airline_id AS VARCHAR), tail_number, manufacturer, model,
               CAST(capacity AS VARCHAR), CAST(manufacture_year AS VARCHAR), status, CAST(created_at AS VARCHAR),
               source_system, batch_id] AS tiebreak
    FROM aircraft
)
SELECT aircraft_id, airline_id, tail_number, manufacturer, model, capacity, manufacture_year, status,
       timezone('UTC', created_at) AS created_at, timezone('UTC', updated_at) AS updated_at, extract_date
FROM screened
WHERE aircraft_id IS NOT NULL AND airline_id IS NOT NULL AND tail_number IS NOT NULL AND capacity IS NOT NULL
  AND status IS NOT NULL AND capacity > 0 AND status IN ('active', 'maintenance', 'retired')
QUALIFY row_number() OVER (PARTITION BY aircraft_id, extract_date ORDER BY updated_at DESC NULLS LAST,
    ingestion_timestamp DESC NULLS LAST, file_name DESC NULLS LAST, list_transform(tiebreak, lambda x: coalesce('1' || x, '0')) DESC NULLS LAST) = 1
