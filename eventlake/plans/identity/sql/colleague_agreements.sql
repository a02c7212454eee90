WITH leads AS (
    SELECT * FROM ${comparable_leads} QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY event_timestamp DESC) = 1
), pairs AS (
    SELECT a.source_id AS left_id, b.source_id AS right_id, coalesce(a.phone = b.phone, false) AS phone_agrees,
           list_transform([[a.full_name, b.full_name], [a.email, b.email]], lambda t: coalesce(len(list_filter(
               range(1, greatest(length(t[1]), length(t[2])) + 1),
               lambda i: left(t[1], i - 1) = left(t[2], i - 1) AND (
                   substr(t[1], i + 1) = substr(t[2], i + 1)
                   OR substr(t[1], i) = substr(t[2], i + 1)
                   OR substr(t[1], i + 1) = substr(t[2], i)
               ))) > 0, false)) AS near
    FROM leads a JOIN leads b ON a.company = b.company AND a.source_id < b.source_id
)
SELECT left_id, right_id, near[1] AS name_agrees, near[2] AS email_agrees, phone_agrees FROM pairs
