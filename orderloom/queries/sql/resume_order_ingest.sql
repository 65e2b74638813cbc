SELECT * EXCLUDE (broker_ts), if(broker_ts < '2024-03-28', '2024-03-28', '2024-04-01')::TIMESTAMP AS ingested_at
FROM $surviving_messages
