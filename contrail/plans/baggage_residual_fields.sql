-- Undeclared top-level fields of parseable baggage lines.
WITH parsed AS (
    SELECT file_name, extract_date, line FROM baggage_lines
    WHERE json_valid(line) AND json_type(line) = 'OBJECT'
), fields AS (
    SELECT file_name, extract_date, line, unnest(json_keys(line)) AS field FROM parsed
)
SELECT field, CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT file_name) AS BIGINT) AS files,
       min(extract_date) AS first_date, max(extract_date) AS last_date,
       CAST(count(DISTINCT json_extract_string(line, '$."' || field || '"')) AS BIGINT) AS distinct_values
FROM fields
WHERE field NOT IN ('bagId', 'pnrBookingId', 'bagTag', 'pieces', 'weightKg', 'bagStatus', 'createdAt', 'updatedAt',
                    'source_system', 'ingestion_timestamp', 'batch_id', 'file_name')
GROUP BY field
