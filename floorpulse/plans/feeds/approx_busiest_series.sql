SELECT device_eam_code, collection_point_code, count(*) AS estimated_readings,
       (sum(count(*)) OVER ())::BIGINT AS total_readings
FROM point_readings
WHERE device_eam_code <> '' AND collection_point_code <> ''
GROUP BY device_eam_code, collection_point_code
QUALIFY estimated_readings * 100 >= total_readings
