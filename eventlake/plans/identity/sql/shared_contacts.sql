WITH leads AS ${comparable_leads}, contacts AS (
    SELECT source_id, _ingested_at, 'email' AS kind, email AS contact FROM leads
    UNION SELECT source_id, _ingested_at, 'phone', phone FROM leads
)
SELECT a.source_id AS one, b.source_id AS other, min(greatest(a._ingested_at, b._ingested_at)) AS known_since
FROM contacts a JOIN contacts b ON a.kind = b.kind AND a.contact = b.contact AND a.source_id <> b.source_id
GROUP BY ALL
