WITH leads AS ${newest_leads},
activities AS (SELECT DISTINCT * FROM activities_raw),
emails AS (SELECT DISTINCT * FROM email_events_raw),
outcomes(rule_name, holds) AS (
    SELECT 'email_has_at', contains(email, '@') FROM leads
    UNION ALL SELECT 'employees_positive', employees > 0 FROM leads
    UNION ALL SELECT 'activity_id_unique', count(*) OVER (PARTITION BY source_id) = 1 FROM activities
    UNION ALL SELECT 'activity_lead_known', lead_id IN (SELECT source_id FROM leads_raw) FROM activities
    UNION ALL SELECT 'email_type_known',
        activity_type IN ('email_sent', 'email_open', 'email_click', 'email_bounce', 'email_unsubscribe') FROM emails
    UNION ALL SELECT 'send_campaign_known', campaign_id IN (SELECT source_id FROM campaigns_raw)
        FROM emails WHERE activity_type = 'email_sent'
    UNION ALL SELECT 'campaign_not_future', event_timestamp <= _ingested_at FROM (SELECT DISTINCT * FROM campaigns_raw)
), rules AS (
    SELECT unnest(['email_has_at', 'employees_positive', 'activity_id_unique', 'activity_lead_known',
                   'email_type_known', 'send_campaign_known', 'campaign_not_future']) AS rule_name
)
SELECT r.rule_name, count(o.rule_name) AS n_rows, count(o.rule_name) FILTER (holds IS NOT TRUE) AS n_failed, n_failed = 0 AS passed
FROM rules r LEFT JOIN outcomes o ON o.rule_name = r.rule_name
GROUP BY r.rule_name
