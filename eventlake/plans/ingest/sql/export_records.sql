WITH files AS (
    SELECT *, regexp_extract_all(payload, '(?:"[^"]*"|[^"\r\n])+') AS lines FROM ${signed_payloads} WHERE source = 'export' AND is_signed
), lines AS (
    SELECT entity, payload_id AS file_id, received_at, generate_subscripts(lines, 1) - 1 AS record_no, unnest(lines) AS line FROM files
), fielded AS (
    SELECT * EXCLUDE (line), list_transform(
        regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda f: nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')
    ) AS fields
    FROM lines
), named AS (
    SELECT r.* EXCLUDE (fields), map(h.fields, r.fields) AS field
    FROM fielded r JOIN fielded h ON h.file_id = r.file_id AND h.record_no = 0 AND r.record_no > 0
    WHERE len(r.fields) = len(h.fields)
), keyed AS (
    SELECT *, if(regexp_full_match(field['Id'], '-?[0-9]+'), TRY_CAST(field['Id'] AS BIGINT), NULL) AS source_id,
           if(regexp_full_match(field['Date'], '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:[0-5]\d'),
              TRY_CAST(field['Date'] AS TIMESTAMP) AT TIME ZONE 'UTC', NULL) AS event_timestamp
    FROM named
)
SELECT * FROM keyed WHERE source_id IS NOT NULL AND event_timestamp IS NOT NULL
