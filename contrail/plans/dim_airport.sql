-- Type 1 airport dimension with rerun-stable surrogate keys.
WITH airports_screened AS (
    SELECT *, [CAST(airport_id AS VARCHAR), iata_code, icao_code, airport_name, city, country, region, timezone, CAST(latitude AS VARCHAR), CAST(longitude AS VARCHAR), CAST(created_at AS VARCHAR), source_system, batch_id] AS tiebreak FROM airports
), airports_cur AS (
    SELECT * FROM airports_screened
    WHERE airport_id IS NOT NULL AND coalesce(trim(iata_code, ' '), '') <> '' AND coalesce(trim(icao_code, ' '), '') <> '' AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT isnan(latitude) AND NOT isnan(longitude)
      AND airport_id IN (SELECT airport_id FROM airports WHERE extract_date = (SELECT max(extract_date) FROM airports))
    QUALIFY row_number() OVER (PARTITION BY airport_id ORDER BY updated_at DESC NULLS LAST, extract_date DESC NULLS LAST,
        ingestion_timestamp DESC NULLS LAST, file_name DESC NULLS LAST,
        list_transform(tiebreak, lambda x: coalesce('1' || x, '0')) DESC NULLS LAST) = 1
)
SELECT CAST(('0x' || substr(sha256('airports|' || CAST(airport_id AS VARCHAR)), 1, 15)) AS BIGINT) AS airport_key, airport_id, trim(iata_code, ' ') AS iata_code, trim(icao_code, ' ') AS icao_code,
       airport_name, city, country, region, timezone, latitude, longitude
FROM airports_cur
