SELECT team, source_id, company, if(team = 'ai', full_name, NULL) AS full_name, if(team = 'ai', phone, NULL) AS phone,
       CASE team WHEN 'ai' THEN email WHEN 'ml' THEN sha256(lower(trim(email, ' ')))
            ELSE '***' || regexp_extract(email, '@[^@]*\z') END AS email
FROM (SELECT *, unnest(['bi', 'ml', 'ai']) AS team FROM ${newest_leads})
