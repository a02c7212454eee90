SELECT sent_at::DATE AS send_date, campaign_id, count(*) AS sent, count(*) FILTER (n_opens > 0) AS opened,
       count(*) FILTER (n_clicks > 0) AS clicked
FROM ${email_engagement}
GROUP BY ALL
