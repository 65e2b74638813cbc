SELECT * EXCLUDE (broker_ts), TIMESTAMP '2024-04-01' AS ingested_at FROM $surviving_messages
