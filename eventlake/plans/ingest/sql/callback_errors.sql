SELECT payload_id AS delivery_id, len(errors) = 0 AS is_valid, errors FROM ${decoded_callbacks}
