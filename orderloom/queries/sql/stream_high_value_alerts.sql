SELECT msg_partition, msg_offset, order_id, user_id, amount, membership, previous_max_amount,
       amount > previous_max_amount AS is_personal_record
FROM $decoded_messages
LEFT JOIN user_profiles USING (user_id)
LEFT JOIN (SELECT user_id, max(amount) AS previous_max_amount FROM $valid_rows GROUP BY 1) USING (user_id)
WHERE is_valid AND status = 'placed' AND amount > 5000
