-- uses: alarms, samples
SELECT keycode, alarm_id, epoch_ms(alarm_ms) AS alarm_at, collection_point_code, count(*) AS samples,
       avg(point_value) AS mean_value, max(point_value) AS max_value, arg_max(point_value, ts_ms) AS last_value
FROM alarms JOIN samples ON device_eam_code = keycode AND ts_ms BETWEEN alarm_ms - 300000 AND alarm_ms
GROUP BY ALL
