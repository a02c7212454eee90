SELECT left_id, right_id, 4 * name_agrees::INT + 4 * email_agrees::INT + 6 * phone_agrees::INT AS score
FROM ${colleague_agreements}
WHERE score >= 8
