-- Late or missing deliveries per source system and extract day.
WITH systems(code, hhmm, step) AS (
    VALUES ('mdm', '01:10', 14), ('crm', '01:45', 1), ('fos', '02:15', 1), ('pss', '02:40', 1), ('pay', '03:05', 1)
), calendar AS (
    SELECT code, CAST(d AS DATE) AS extract_date,
           CAST(strftime(CAST(d AS DATE), '%Y-%m-%d') || ' ' || hhmm || ':00+00' AS TIMESTAMPTZ) AS expected_at
    FROM systems, generate_series(DATE '2025-03-01', DATE '2025-06-03', to_days(step)) AS g(d)
), arrivals AS (
    SELECT 'mdm' AS code, extract_date, ingestion_timestamp AS ts FROM airlines
    UNION ALL SELECT 'mdm', extract_date, ingestion_timestamp FROM airports
    UNION ALL SELECT 'mdm', extract_date, ingestion_timestamp FROM aircraft
    UNION ALL SELECT 'mdm', extract_date, ingestion_timestamp FROM routes
    UNION ALL SELECT 'crm', extract_date, ingestion_timestamp FROM customers
    UNION ALL SELECT 'crm', extract_date, ingestion_timestamp FROM feedback
    UNION ALL SELECT 'fos', extract_date, ingestion_timestamp FROM flights
    UNION ALL SELECT 'pss', extract_date, ingestion_timestamp FROM bookings
    UNION ALL SELECT 'pay', extract_date, ingestion_timestamp FROM payment_envelopes
    UNION ALL SELECT 'fos', extract_date, CASE WHEN regexp_full_match(trim(json_extract_string(line, '$.ingestion_timestamp'), ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:?[0-9]{2})?') THEN try_cast(CASE WHEN regexp_matches(trim(json_extract_string(line, '$.ingestion_timestamp'), ' '), '(Z|[+-][0-9]{2}:?[0-9]{2})$') THEN trim(json_extract_string(line, '$.ingestion_timestamp'), ' ') ELSE trim(json_extract_string(line, '$.ingestion_timestamp'), ' ') || 'Z' END AS TIMESTAMPTZ) END
              FROM baggage_lines WHERE json_valid(line) AND json_type(line) = 'OBJECT'
), landed AS (
    SELECT code, extract_date, max(ts) AS landed_at FROM arrivals GROUP BY code, extract_date
)
SELECT c.code AS source_system_code, c.extract_date, timezone('UTC', c.expected_at) AS expected_at,
       timezone('UTC', l.landed_at) AS landed_at,
       CAST(CASE WHEN l.landed_at IS NOT NULL THEN
            greatest(floor((epoch_us(l.landed_at) - epoch_us(c.expected_at)) / 60000000.0), 0) END AS BIGINT) AS minutes_late,
       CASE WHEN l.landed_at IS NULL THEN 'missing'
            WHEN l.landed_at > c.expected_at + INTERVAL 30 MINUTE THEN 'late' ELSE 'on_time' END AS status
FROM calendar c LEFT JOIN landed l ON c.code = l.code AND c.extract_date = l.extract_date
