SELECT CASE grouping(program_id, campaign_id, variant)
           WHEN 0 THEN 'variant' WHEN 1 THEN 'campaign' WHEN 3 THEN 'program' ELSE 'total' END AS hierarchy_level,
       program_id, campaign_id, variant, count(*) AS sent, count(*) FILTER (n_opens > 0) AS opened,
       count(*) FILTER (n_clicks > 0) AS clicked, opened / sent AS open_rate, clicked / sent AS click_rate
FROM ${email_engagement} LEFT JOIN ${newest_campaigns} USING (campaign_id)
GROUP BY ROLLUP (program_id, campaign_id, variant)
HAVING count(*) > 0
