-- uses: matched_readings
SELECT msg_id, point_id AS rule_rowkey, uuid AS record_id, coalesce(alarm_system, '') AS alarm_system,
       epoch_ms(if(ts_ms BETWEEN 1000000000000 AND 9999999999999, ts_ms, NULL)) AS alarm_time,
       device_eam_code AS keycode, coalesce(alarm_id, '') AS alarm_id,
       coalesce(alarm_id_name, '') AS alarm_id_name, coalesce(alarm_level, '') AS alarm_level,
       point_value AS current_value
FROM matched_readings
WHERE isfinite(point_value) AND point_value > upper_limit
