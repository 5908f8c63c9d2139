-- Type 1 route dimension with rerun-stable surrogate keys and the decoded flag.
WITH routes_screened AS (
    SELECT *, [CAST(route_id AS VARCHAR), CAST(airline_id AS VARCHAR), CAST(origin_airport_id AS VARCHAR), CAST(dest_airport_id AS VARCHAR), CAST(distance_km AS VARCHAR), CAST(typical_duration_min AS VARCHAR), is_international, CAST(created_at AS VARCHAR), source_system, batch_id] AS tiebreak FROM routes
), routes_cur AS (
    SELECT * FROM routes_screened
    WHERE trim(is_international, ' ') IN ('Y', 'N') AND route_id IS NOT NULL AND airline_id IS NOT NULL AND origin_airport_id IS NOT NULL AND dest_airport_id IS NOT NULL AND distance_km IS NOT NULL AND typical_duration_min IS NOT NULL AND origin_airport_id IS DISTINCT FROM dest_airport_id
      AND route_id IN (SELECT route_id FROM routes WHERE extract_date = (SELECT max(extract_date) FROM routes))
    QUALIFY row_number() OVER (PARTITION BY route_id ORDER BY updated_at DESC NULLS LAST, extract_date DESC NULLS LAST,
        ingestion_timestamp DESC NULLS LAST, file_name DESC NULLS LAST,
        list_transform(tiebreak, lambda x: coalesce('1' || x, '0')) DESC NULLS LAST) = 1
)
SELECT CAST(('0x' || substr(sha256('routes|' || CAST(route_id AS VARCHAR)), 1, 15)) AS BIGINT) AS route_key, route_id, airline_id, origin_airport_id, dest_airport_id, distance_km,
       typical_duration_min, trim(is_international, ' ') = 'Y' AS is_international
FROM routes_cur
