-- Type 1 airline dimension with rerun-stable surrogate keys.
WITH airlines_screened AS (
    SELECT *, [CAST(airline_id AS VARCHAR), iata_code, icao_code, airline_name, country, alliance, headquarters_city, CAST(founded_year AS VARCHAR), status, CAST(created_at AS VARCHAR), source_system, batch_id] AS tiebreak FROM airlines
), airlines_cur AS (
    SELECT * FROM airlines_screened
    WHERE airline_id IS NOT NULL AND coalesce(trim(iata_code, ' '), '') <> '' AND coalesce(trim(icao_code, ' '), '') <> '' AND coalesce(trim(airline_name, ' '), '') <> '' AND lower(trim(status, ' ')) IN ('active', 'inactive')
      AND airline_id IN (SELECT airline_id FROM airlines WHERE extract_date = (SELECT max(extract_date) FROM airlines))
    QUALIFY row_number() OVER (PARTITION BY airline_id ORDER BY updated_at DESC NULLS LAST, extract_date DESC NULLS LAST,
        ingestion_timestamp DESC NULLS LAST, file_name DESC NULLS LAST,
        list_transform(tiebreak, lambda x: coalesce('1' || x, '0')) DESC NULLS LAST) = 1
)
SELECT CAST(('0x' || substr(sha256('airlines|' || CAST(airline_id AS VARCHAR)), 1, 15)) AS BIGINT) AS airline_key, airline_id, trim(iata_code, ' ') AS iata_code, trim(icao_code, ' ') AS icao_code,
       trim(airline_name, ' ') AS airline_name, country, alliance, headquarters_city, founded_year, lower(trim(status, ' ')) AS status
FROM airlines_cur
