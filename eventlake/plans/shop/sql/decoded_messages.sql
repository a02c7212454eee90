WITH parsed AS (
    SELECT *, CASE WHEN json_valid(payload) THEN if(json_type(payload) = 'OBJECT', payload::JSON, NULL) END AS doc
    FROM shop_messages
), typed AS (
    SELECT *,
           if(json_type(doc, '$.quantity') IN ('BIGINT', 'UBIGINT'), TRY_CAST(doc ->> 'quantity' AS INT), NULL) AS quantity,
           if(json_type(doc, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), TRY_CAST(doc ->> 'amount' AS DOUBLE), NULL) AS amount,
           if(regexp_full_match(doc ->> 'event_time', '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{3})?'),
              TRY_CAST(doc ->> 'event_time' AS TIMESTAMP) AT TIME ZONE 'UTC', NULL) AS event_time
    FROM parsed
), judged AS (
    SELECT *, CASE
        WHEN topic NOT IN ('shop.orders', 'shop.cart', 'shop.pageviews') THEN 'unknown_topic'
        WHEN doc IS NULL THEN 'malformed'
        WHEN topic <> 'shop.pageviews' AND quantity IS NULL AND json_type(doc, '$.quantity') <> 'NULL' THEN 'bad_type'
        WHEN topic = 'shop.orders' AND amount IS NULL AND json_type(doc, '$.amount') <> 'NULL' THEN 'bad_type'
        WHEN event_time IS NULL THEN 'bad_time'
        ELSE 'ok' END AS outcome
    FROM typed
)
SELECT message_id, topic, outcome, NULL::VARCHAR AS record_id, NULL::VARCHAR AS user_id, NULL::VARCHAR AS product_id,
       NULL::VARCHAR AS product_name, NULL::VARCHAR AS category, NULL::VARCHAR AS kind, NULL::INT AS quantity,
       NULL::DOUBLE AS amount, NULL::TIMESTAMPTZ AS event_time
FROM judged WHERE outcome <> 'ok'
UNION ALL
SELECT message_id, topic, outcome,
       CASE topic WHEN 'shop.orders' THEN doc ->> 'order_id' WHEN 'shop.cart' THEN doc ->> 'event_id' ELSE doc ->> 'view_id' END,
       doc ->> 'user_id', doc ->> 'product_id',
       if(topic <> 'shop.pageviews', doc ->> 'product_name', NULL), if(topic <> 'shop.cart', doc ->> 'category', NULL),
       CASE topic WHEN 'shop.orders' THEN doc ->> 'status' WHEN 'shop.cart' THEN doc ->> 'action' ELSE doc ->> 'page_type' END,
       if(topic <> 'shop.pageviews', quantity, NULL), if(topic = 'shop.orders', amount, NULL), event_time
FROM judged WHERE outcome = 'ok'
