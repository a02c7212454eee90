WITH bodies AS (
    SELECT received_at::DATE AS received_date, list_distinct(json_keys(doc)) AS names FROM ${decoded_callbacks} WHERE doc IS NOT NULL
), days AS (
    SELECT received_date, count(*) AS n_bodies FROM bodies GROUP BY ALL
), seen AS (
    SELECT received_date, field_name, count(*) AS n FROM (SELECT received_date, unnest(names) AS field_name FROM bodies) GROUP BY ALL
), expected AS (
    SELECT received_date, true AS is_expected,
           unnest(['id', 'occurredAt', 'leadId', 'eventType', 'campaignId', 'variant', 'scoreDelta', 'detail']) AS field_name
    FROM days
)
SELECT received_date, field_name, if(is_expected, 'removed', 'new') AS drift, coalesce(n, 0) AS n_with_field, n_bodies
FROM seen FULL JOIN expected USING (received_date, field_name) JOIN days USING (received_date)
WHERE n IS NULL OR is_expected IS NULL
