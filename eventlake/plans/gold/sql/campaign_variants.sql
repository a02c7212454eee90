SELECT campaign_id, variant, program_id, program_name, campaign_name, coalesce(variant = control_variant, false) AS is_control,
       is_orphan, concat_ws(' > ', program_name, campaign_name, variant) AS hierarchy_path
FROM (SELECT *, unnest(if(len(list_distinct(variants)) > 0, list_distinct(variants), [NULL])) AS variant FROM ${newest_campaigns})
