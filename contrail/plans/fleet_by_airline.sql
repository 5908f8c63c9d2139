-- Non-retired aircraft per airline.
WITH screened AS (
    SELECT *, [CAST(aircraft_id AS VARCHAR), CAST(airline_id AS VARCHAR), tail_number, manufacturer, model,
               CAST(capacity AS VARCHAR), CAST(manufacture_year AS VARCHAR), status, CAST(created_at AS VARCHAR),
               source_system, batch_id] AS tiebreak
    FROM aircraft
), accepted AS (
    SELECT * FROM screened
    WHERE aircraft_id IS NOT NULL AND airline_id IS NOT NULL AND tail_number IS NOT NULL AND capacity IS NOT NULL
      AND status IS NOT NULL AND capacity > 0 AND status IN ('active', 'maintenance', 'retired')
), newest AS (
    SELECT DISTINCT aircraft_id FROM aircraft WHERE extract_date = (SELECT max(extract_date) FROM aircraft)
), cur AS (
    SELECT * FROM accepted WHERE aircraft_id IN (SELECT aircraft_id FROM newest)
    QUALIFY row_number() OVER (PARTITION BY aircraft_id ORDER BY updated_at DESC NULLS LAST,
        extract_date DESC NULLS LAST, ingestion_timestamp DESC NULLS LAST, file_name DESC NULLS LAST,
        list_transform(tiebreak, lambda x: coalesce('1' || x, '0')) DESC NULLS LAST) = 1
)
SELECT airline_id, list_sort(list(DISTINCT aircraft_id)) AS aircraft_ids, CAST(count(DISTINCT aircraft_id) AS BIGINT) AS fleet_size
FROM cur WHERE status <> 'retired'
GROUP BY airline_id
