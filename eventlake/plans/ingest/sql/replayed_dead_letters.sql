WITH letters AS (
    SELECT *, list_transform(['id', 'leadId', 'campaignId', 'scoreDelta'], lambda name: json_extract_string(doc, '$.' || name)) AS texts
    FROM ${decoded_callbacks}
    WHERE NOT (is_signed AND len(errors) = 0)
), judged AS (
    SELECT *, coalesce(
        (is_signed OR by_retired_key)
        AND NOT list_has_any(errors, ['malformed', 'occurredAt', 'eventType'])
        AND texts[1] IS NOT NULL
        AND len(list_filter(texts, lambda t: t IS NOT NULL AND NOT (regexp_full_match(t, '-?[0-9]+') AND TRY_CAST(t AS BIGINT) IS NOT NULL))) = 0
        AND (texts[4] IS NULL OR TRY_CAST(texts[4] AS INT) IS NOT NULL), false) AS recovered
    FROM letters
), events AS (
    SELECT payload_id AS delivery_id, recovered, if(recovered, TRY_CAST(texts[1] AS BIGINT), NULL) AS source_id,
           if(recovered, event_timestamp, NULL) AS event_timestamp, if(recovered, TRY_CAST(texts[2] AS BIGINT), NULL) AS lead_id
    FROM judged
)
SELECT e.*, if(recovered, s.source_id IS NOT NULL, NULL) AS already_stored
FROM events e LEFT JOIN ${stored_event_keys} s ON s.source_id = e.source_id AND s.event_timestamp = e.event_timestamp
