-- uses: timely_readings
SELECT msg_id, uuid, ts_ms, device_eam_code, collection_point_code, point_value
FROM timely_readings
QUALIFY coalesce(uuid, '') = '' OR row_number() OVER (PARTITION BY uuid, ts_ms ORDER BY arrived_at, msg_id) = 1
