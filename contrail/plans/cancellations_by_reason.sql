-- Cancelled flights per airline and reason with the reason's share of the airline.
WITH screened AS (
    SELECT *, lower(trim(status)) AS c_status, lower(trim(cancellation_reason)) AS c_reason,
           [CAST(flight_id AS VARCHAR), flight_number, CAST(airline_id AS VARCHAR), CAST(aircraft_id AS VARCHAR),
            CAST(route_id AS VARCHAR), CAST(origin_airport_id AS VARCHAR), CAST(dest_airport_id AS VARCHAR),
            CAST(scheduled_departure_ts AS VARCHAR), CAST(scheduled_arrival_ts AS VARCHAR),
            CAST(actual_departure_ts AS VARCHAR), CAST(actual_arrival_ts AS VARCHAR), status,
            CAST(delay_minutes AS VARCHAR), cancellation_reason, CAST(distance_km AS VARCHAR),
            CAST(created_at AS VARCHAR), source_system, batch_id] AS tiebreak
    FROM flights
), accepted AS (
    SELECT * FROM screened
    WHERE flight_id IS NOT NULL AND flight_number IS NOT NULL AND airline_id IS NOT NULL
      AND aircraft_id IS NOT NULL AND route_id IS NOT NULL AND origin_airport_id IS NOT NULL
      AND dest_airport_id IS NOT NULL AND scheduled_departure_ts IS NOT NULL
      AND scheduled_arrival_ts IS NOT NULL AND status IS NOT NULL AND delay_minutes IS NOT NULL
      AND c_status IN ('arrived', 'delayed', 'cancelled', 'diverted')
      AND (c_reason IS NULL OR c_reason IN ('weather', 'mechanical', 'crew', 'atc', 'security', 'other'))
), cur AS (
    SELECT * FROM accepted
    QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY updated_at DESC NULLS LAST,
        extract_date DESC NULLS LAST, ingestion_timestamp DESC NULLS LAST, file_name DESC NULLS LAST,
        list_transform(tiebreak, lambda x: coalesce('1' || x, '0')) DESC NULLS LAST) = 1
)
SELECT airline_id, c_reason AS reason, CAST(count(*) AS BIGINT) AS cancelled,
       count(*) / sum(count(*)) OVER (PARTITION BY airline_id) AS share
FROM cur WHERE c_status = 'cancelled'
GROUP BY airline_id, c_reason
