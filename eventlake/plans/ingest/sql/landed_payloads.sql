SELECT source, payload_id, received_at::DATE AS landing_date, hour(received_at)::INT AS landing_hour,
       strlen(payload) AS n_bytes, sha256(payload) AS digest
FROM ${signed_payloads}
WHERE is_signed
