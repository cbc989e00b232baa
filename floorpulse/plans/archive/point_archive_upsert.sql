SELECT upper(md5(coalesce(device_eam_code, 'null')
                 || if(regexp_matches(collection_point_code, '[^\s\pZ]'), '|' || collection_point_code, '')
                ))[:6] || '|' || ts_ms AS rowkey,
       msg_id, device_eam_code, collection_point_code, ts_ms, point_value
FROM point_readings
WHERE ts_ms BETWEEN 1000000000000 AND 9999999999999
QUALIFY row_number() OVER (PARTITION BY rowkey ORDER BY msg_id DESC) = 1
