WITH payloads AS (
    SELECT *, errors = ['malformed'] AS is_malformed
    FROM (SELECT * FROM ${decoded_callbacks} UNION ALL BY NAME SELECT * FROM ${signed_payloads} WHERE source = 'export')
), replayed AS (
    SELECT source, received_at, CASE
        WHEN payload IS NULL THEN 'no_payload'
        WHEN NOT (is_signed OR by_retired_key) THEN 'bad_signature'
        WHEN is_malformed THEN 'malformed'
        WHEN NOT recovered THEN 'bad_fields' END AS reason
    FROM payloads LEFT JOIN ${replayed_dead_letters} ON source = 'webhook' AND delivery_id = payload_id
), before AS ${dead_letter_depths}
SELECT 'before' AS phase, * FROM before
UNION ALL
SELECT 'after', source, reason, count(received_at), min(received_at), count(received_at) > 0
FROM before LEFT JOIN replayed USING (source, reason)
GROUP BY source, reason
