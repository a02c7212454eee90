SELECT source, payload_id, CASE
    WHEN payload IS NULL THEN 'no_payload'
    WHEN coalesce(signature, '') = '' THEN 'unsigned'
    WHEN is_signed THEN 'valid'
    WHEN by_retired_key THEN 'retired_key'
    ELSE 'invalid' END AS verdict
FROM ${signed_payloads}
