SELECT team, source_id, territory, company, lead_status
FROM ${newest_leads}
JOIN (VALUES ('bi', 'amer'), ('bi', 'emea'), ('bi', 'apac'), ('ml', 'amer'), ('ml', 'apac'), ('ai', 'emea')) grants(team, territory)
USING (territory)
