-- Type 1 aircraft dimension with rerun-stable surrogate keys.
WITH aircraft_screened AS (
    SELECT *, [CAST(aircraft_id AS VARCHAR), CAST(airline_id AS VARCHAR), tail_number, manufacturer, model, CAST(capacity AS VARCHAR), CAST(manufacture_year AS VARCHAR), status, CAST(created_at AS VARCHAR), source_system, batch_id] AS tiebreak FROM aircraft
), aircraft_cur AS (
    SELECT * FROM aircraft_screened
    WHERE aircraft_id IS NOT NULL AND airline_id IS NOT NULL AND tail_number IS NOT NULL AND capacity > 0 AND status IN ('active', 'maintenance', 'retired')
      AND aircraft_id IN (SELECT aircraft_id FROM aircraft WHERE extract_date = (SELECT max(extract_date) FROM aircraft))
    QUALIFY row_number() OVER (PARTITION BY aircraft_id ORDER BY updated_at DESC NULLS LAST, extract_date DESC NULLS LAST,
        ingestion_timestamp DESC NULLS LAST, file_name DESC NULLS LAST,
        list_transform(tiebreak, lambda x: coalesce('1' || x, '0')) DESC NULLS LAST) = 1
)
SELECT CAST(('0x' || substr(sha256('aircraft|' || CAST(aircraft_id AS VARCHAR)), 1, 15)) AS BIGINT) AS aircraft_key, aircraft_id, airline_id, tail_number, manufacturer, model, capacity,
       manufacture_year, status
FROM aircraft_cur
