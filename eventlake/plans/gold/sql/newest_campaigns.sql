SELECT c.source_id AS campaign_id, c.program_id, c.campaign_name, c.variants, c.control_variant, p.program_name,
       p.source_id IS NULL AS is_orphan
FROM (FROM campaigns_raw QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY event_timestamp DESC) = 1) c
LEFT JOIN (FROM programs_raw QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY event_timestamp DESC) = 1) p
  ON p.source_id = c.program_id
