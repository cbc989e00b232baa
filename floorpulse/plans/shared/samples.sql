SELECT device_eam_code, collection_point_code, ts_ms, arg_max(point_value, msg_id) AS point_value
FROM point_readings
WHERE device_eam_code <> '' AND collection_point_code <> '' AND isfinite(point_value)
  AND ts_ms BETWEEN 1000000000000 AND 9999999999999
GROUP BY ALL
