WITH variants AS (
    SELECT campaign_id, variant, coalesce(variant = control_variant, false) AS is_control, count(*) AS sent,
           count(*) FILTER (n_clicks > 0) AS clicked, clicked / sent AS click_rate
    FROM ${email_engagement} LEFT JOIN ${newest_campaigns} USING (campaign_id)
    WHERE campaign_id IS NOT NULL AND variant IS NOT NULL
    GROUP BY campaign_id, variant, is_control
), compared AS (
    SELECT v.*, c.click_rate AS control_rate, c.sent AS control_sent, (v.clicked + c.clicked) / (v.sent + c.sent) AS pooled
    FROM variants v LEFT JOIN variants c ON c.campaign_id = v.campaign_id AND c.is_control AND NOT v.is_control
)
SELECT campaign_id, variant, is_control, sent, clicked, click_rate, click_rate / nullif(control_rate, 0) - 1 AS lift,
       (click_rate - control_rate) / nullif(sqrt(pooled * (1 - pooled) * (1 / sent + 1 / control_sent)), 0) AS z_score
FROM compared
