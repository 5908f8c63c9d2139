-- Accepted route rows with the decoded international flag, one per (route_id, extract_date).
WITH screened AS (
    SELECT *, CASE trim(is_international, ' ') WHEN 'Y' THEN TRUE WHEN 'N' THEN FALSE END AS intl,
           [CAST(route_id AS VARCHAR), CAST(airline_id AS VARCHAR), CAST(origin_airport_id AS VARCHAR),
            CAST(dest_airport_id AS VARCHAR), CAST(distance_km AS VARCHAR), CAST(typical_duration_min AS VARCHAR),
            is_international, CAST(created_at AS VARCHAR), source_system, batch_id] AS tiebreak
    FROM routes
)
SELECT route_id, airline_id, origin_airport_id, dest_airport_id, distance_km, typical_duration_min,
       intl AS is_international, timezone('UTC', created_at) AS created_at, timezone('UTC', updated_at) AS updated_at,
       extract_date
FROM screened
WHERE intl IS NOT NULL AND route_id IS NOT NULL AND airline_id IS NOT NULL AND origin_airport_id IS NOT NULL
  AND dest_airport_id IS NOT NULL AND distance_km IS NOT NULL AND typical_duration_min IS NOT NULL
  AND origin_airport_id IS DISTINCT FROM dest_airport_id
QUALIFY row_number() OVER (PARTITION BY route_id, extract_date ORDER BY updated_at DESC NULLS LAST,
    ingestion_timestamp DESC NULLS LAST, file_name DESC NULLS LAST, list_transform(tiebreak, lambda x: coalesce('1' || x, '0')) DESC NULLS LAST) = 1
