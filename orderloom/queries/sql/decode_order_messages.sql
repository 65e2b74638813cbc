SELECT * EXCLUDE (broker_ts, is_valid, is_on_time) FROM $decoded_messages
