-- uses: timed_alarm_records
SELECT msg_id, coalesce(strftime(epoch_ms(alarm_ms), '%Y-%m-%d %H:%M:%S'), '') AS time_text,
       coalesce(floor(alarm_ms / 1000)::BIGINT::VARCHAR, '') AS epoch_seconds,
       coalesce(alarm_ms::VARCHAR, '') AS epoch_millis
FROM timed_alarm_records
