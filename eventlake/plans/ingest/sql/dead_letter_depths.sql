WITH judged AS (
    SELECT source, received_at, CASE
        WHEN payload IS NULL THEN 'no_payload'
        WHEN NOT is_signed THEN 'bad_signature'
        WHEN errors = ['malformed'] THEN 'malformed'
        WHEN len(errors) > 0 THEN 'bad_fields' END AS reason
    FROM (SELECT * FROM ${decoded_callbacks} UNION ALL BY NAME SELECT * FROM ${signed_payloads} WHERE source = 'export')
)
SELECT source, reason, count(received_at) AS depth, min(received_at) AS oldest_received_at, depth > 0 AS alarm
FROM (
    VALUES ('webhook', 'no_payload'), ('webhook', 'bad_signature'), ('webhook', 'malformed'), ('webhook', 'bad_fields'),
           ('export', 'no_payload'), ('export', 'bad_signature')
) lines(source, reason)
LEFT JOIN judged USING (source, reason)
GROUP BY source, reason
