-- uses: timely_readings
SELECT device_eam_code, collection_point_code, epoch_ms(ts_ms // 30000 * 30000) AS window_start,
       count(*) AS readings, min(point_value) AS min_value, max(point_value) AS max_value,
       avg(point_value) AS mean_value
FROM timely_readings
WHERE device_eam_code <> '' AND collection_point_code <> '' AND isfinite(point_value)
GROUP BY ALL
