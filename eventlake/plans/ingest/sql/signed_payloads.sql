WITH pads AS (
    SELECT key, pad, unhex(string_agg(printf('%02x', xor(if(i <= length(key), ascii(key[i]), 0), pad)), '' ORDER BY i)) AS block
    FROM (VALUES ('demo-key-2'), ('demo-key-1')) k(key), (VALUES (54), (92)) p(pad), range(1, 65) r(i)
    GROUP BY key, pad
), keys AS (
    SELECT i.key, i.block AS inner_block, o.block AS outer_block FROM pads i JOIN pads o ON o.key = i.key AND i.pad < o.pad
), payloads AS (
    SELECT 'webhook' AS source, delivery_id AS payload_id, NULL AS entity, received_at, body AS payload, signature FROM webhook_deliveries
    UNION ALL SELECT 'export', file_id, entity, received_at, content, signature FROM export_files
)
SELECT p.*, coalesce(k.key = 'demo-key-2', false) AS is_signed, coalesce(k.key = 'demo-key-1', false) AS by_retired_key
FROM payloads p
LEFT JOIN keys k ON lower(p.signature) = sha256(k.outer_block || unhex(sha256(k.inner_block || encode(p.payload))))
