-- uses: timed_alarm_records
WITH fields AS (
  SELECT *,
         CASE WHEN regexp_full_match(field_value, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND field_value >= '0001'
              THEN epoch_ms(try_strptime(field_value, '%Y-%m-%d %H:%M:%S')) END AS field_ms
  FROM hash_polls),
hashes AS (
  SELECT hash_key, polled_at,
         max(field_ms) FILTER (field_name = 'startTime') AS start_ms,
         max(field_ms) FILTER (field_name = 'endTime') AS end_ms,
         max(field_value) FILTER (field_name = 'reason') AS why
  FROM fields GROUP BY ALL)
SELECT msg_id, keycode, epoch_ms(alarm_ms) AS alarm_at,
       coalesce(start_ms <= alarm_ms AND alarm_ms < end_ms, false) AS muted, if(muted, why, NULL) AS reason
FROM timed_alarm_records LEFT JOIN hashes ON hash_key = 'mute:' || keycode AND polled_at <= arrived_at
QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY polled_at DESC) = 1
