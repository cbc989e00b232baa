-- uses: timed_alarm_records
SELECT msg_id, epoch_us(arrived_at) // 1000000 AS ingest_seconds,
       if(alarm_time <> '', alarm_ms, ingest_seconds * 1000) AS event_ms,
       coalesce(alarm_time, '') = '' AS filled
FROM timed_alarm_records
