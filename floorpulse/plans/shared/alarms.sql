-- uses: timed_alarm_records
SELECT DISTINCT keycode, alarm_id, alarm_ms
FROM timed_alarm_records
WHERE keycode <> '' AND alarm_id IS NOT NULL AND alarm_ms IS NOT NULL
