-- Rows read per file against producer manifests, envelope counts and the landing listing.
WITH named AS (
    SELECT path, size_bytes, regexp_extract(path, '([^/]*)$', 1) AS file_name FROM landing_files
), matched AS (
    SELECT *, regexp_extract(file_name, '^[A-Z0-9]+_([A-Z]+)_([A-Z]+)_([0-9]{8})_[A-Z0-9]+\.(csv|json|jsonl|parquet)$', ['sys', 'tok', 'ymd']) AS p
    FROM named
    WHERE NOT starts_with(file_name, '_') AND NOT starts_with(file_name, '.')
      AND regexp_full_match(file_name, '[A-Z0-9]+_[A-Z]+_[A-Z]+_[0-9]{8}_[A-Z0-9]+\.(csv|json|jsonl|parquet)')
), tokens(tok, entity, format, json_style) AS (
    VALUES ('AIRLINES', 'airlines', 'csv', NULL), ('AIRPORTS', 'airports', 'csv', NULL),
           ('ROUTES', 'routes', 'csv', NULL), ('AIRCRAFT', 'aircraft', 'parquet', NULL),
           ('CUSTOMERS', 'customers', 'csv', NULL), ('FEEDBACK', 'customer_feedback', 'json', 'records'),
           ('FLIGHTS', 'flights', 'parquet', NULL), ('BAGGAGE', 'baggage', 'jsonl', 'ndjson'),
           ('BOOKINGS', 'bookings', 'csv', NULL), ('SETTLEMENT', 'payments', 'json', 'envelope')
), discovered AS (
    SELECT file_name, min(t.entity) AS n_entity, min(CAST(strptime(m.p.ymd, '%Y%m%d') AS DATE)) AS n_date
    FROM matched m JOIN tokens t ON m.p.tok = t.tok GROUP BY file_name
), manifest AS (
    SELECT file_name, min(entity) AS m_entity, min(extract_date) AS m_date, sum(row_count) AS manifest_rows
    FROM extract_manifest GROUP BY file_name
), feeds AS (
    SELECT file_name, 'airlines' AS f_entity, min(extract_date) AS f_date, count(*) AS rows_read, NULL::BIGINT AS envelope_count FROM airlines GROUP BY file_name
    UNION ALL SELECT file_name, 'airports', min(extract_date), count(*), NULL FROM airports GROUP BY file_name
    UNION ALL SELECT file_name, 'aircraft', min(extract_date), count(*), NULL FROM aircraft GROUP BY file_name
    UNION ALL SELECT file_name, 'routes', min(extract_date), count(*), NULL FROM routes GROUP BY file_name
    UNION ALL SELECT file_name, 'customers', min(extract_date), count(*), NULL FROM customers GROUP BY file_name
    UNION ALL SELECT file_name, 'flights', min(extract_date), count(*), NULL FROM flights GROUP BY file_name
    UNION ALL SELECT file_name, 'bookings', min(extract_date), count(*), NULL FROM bookings GROUP BY file_name
    UNION ALL SELECT file_name, 'customer_feedback', min(extract_date), count(*), NULL FROM feedback GROUP BY file_name
    UNION ALL SELECT file_name, 'payments', min(extract_date), sum(coalesce(len(transactions), 0)), sum(record_count)
              FROM payment_envelopes GROUP BY file_name
    UNION ALL SELECT file_name, 'baggage', min(extract_date), count(*), NULL FROM baggage_lines GROUP BY file_name
), landed AS (
    SELECT DISTINCT regexp_extract(path, '([^/]*)$', 1) AS file_name FROM landing_files
), names AS (
    SELECT file_name FROM manifest UNION SELECT file_name FROM feeds UNION SELECT file_name FROM discovered
)
SELECT n.file_name, coalesce(m.m_entity, f.f_entity, d.n_entity) AS entity,
       coalesce(m.m_date, f.f_date, d.n_date) AS extract_date, CAST(coalesce(f.rows_read, 0) AS BIGINT) AS rows_read,
       CAST(m.manifest_rows AS BIGINT) AS manifest_rows, CAST(f.envelope_count AS BIGINT) AS envelope_count,
       l.file_name IS NOT NULL AS landed,
       CASE WHEN m.manifest_rows IS NOT NULL AND l.file_name IS NULL THEN 'missing_file'
            WHEN m.manifest_rows IS NULL THEN 'unlisted_file'
            WHEN m.manifest_rows <> coalesce(f.rows_read, 0) THEN 'count_mismatch'
            WHEN f.envelope_count IS NOT NULL AND f.envelope_count <> coalesce(f.rows_read, 0) THEN 'envelope_mismatch'
            ELSE 'ok' END AS status
FROM names n LEFT JOIN manifest m ON n.file_name = m.file_name LEFT JOIN feeds f ON n.file_name = f.file_name
     LEFT JOIN discovered d ON n.file_name = d.file_name LEFT JOIN landed l ON n.file_name = l.file_name
