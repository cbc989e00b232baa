SELECT uuid, count(*) AS deliveries,
       count(DISTINCT (ts_ms, device_eam_code, collection_point_code, collection_point_set, point_value)) AS versions,
       min(msg_id) AS first_msg_id, max(msg_id) AS last_msg_id,
       (epoch_us(max(arrived_at)) - epoch_us(min(arrived_at))) // 1000 AS spread_ms
FROM point_readings
WHERE uuid <> ''
GROUP BY uuid
HAVING count(*) > 1
