WITH parsed AS (
    SELECT *, CASE WHEN json_valid(payload) THEN if(json_type(payload) = 'OBJECT', payload::JSON, NULL) END AS doc
    FROM ${signed_payloads}
    WHERE source = 'webhook'
), typed AS (
    SELECT *,
           if(json_type(doc, '$.id') LIKE '%BIGINT', TRY_CAST(doc ->> 'id' AS BIGINT), NULL) AS source_id,
           if(regexp_full_match(doc ->> 'occurredAt', '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\dZ'),
              TRY_CAST(doc ->> 'occurredAt' AS TIMESTAMP) AT TIME ZONE 'UTC', NULL) AS event_timestamp,
           if(json_type(doc, '$.leadId') LIKE '%BIGINT', TRY_CAST(doc ->> 'leadId' AS BIGINT), NULL) AS lead_id,
           if(json_type(doc, '$.campaignId') LIKE '%BIGINT', TRY_CAST(doc ->> 'campaignId' AS BIGINT), NULL) AS campaign_id,
           if(json_type(doc, '$.scoreDelta') LIKE '%BIGINT', TRY_CAST(doc ->> 'scoreDelta' AS INT), NULL) AS score_delta,
           doc ->> 'eventType' AS activity_type,
           doc ->> 'variant' AS variant,
           if(json_type(doc, '$.eventType') = 'VARCHAR', 'marketing.' || nullif(doc ->> 'eventType', ''), NULL) AS topic
    FROM parsed
)
SELECT *, if(doc IS NULL, ['malformed'], list_filter([
    if(source_id IS NULL, 'id', NULL),
    if(event_timestamp IS NULL, 'occurredAt', NULL),
    if(json_type(doc, '$.eventType') IS DISTINCT FROM 'VARCHAR', 'eventType', NULL),
    if(lead_id IS NULL AND json_type(doc, '$.leadId') <> 'NULL', 'leadId', NULL),
    if(campaign_id IS NULL AND json_type(doc, '$.campaignId') <> 'NULL', 'campaignId', NULL),
    if(score_delta IS NULL AND json_type(doc, '$.scoreDelta') <> 'NULL', 'scoreDelta', NULL)
], lambda name: name IS NOT NULL)) AS errors
FROM typed
