WITH people AS (
    SELECT person_id, count(DISTINCT source_id) AS n_leads,
           any_value(full_name ORDER BY event_timestamp DESC, source_id DESC) AS full_name,
           any_value(email ORDER BY event_timestamp DESC, source_id DESC) AS email,
           any_value(phone ORDER BY event_timestamp DESC, source_id DESC) AS phone,
           any_value(company ORDER BY event_timestamp DESC, source_id DESC) AS company,
           any_value(country ORDER BY event_timestamp DESC, source_id DESC) AS country
    FROM leads_raw JOIN ${persons_by_contact_or_typo} USING (source_id)
    GROUP BY person_id
)
SELECT people.* REPLACE (coalesce(canonical_value, 'unknown') AS country)
FROM people LEFT JOIN data_dictionary ON field_name = 'country' AND raw_value = lower(trim(country, ' '))
