WITH hashes AS (
  SELECT hash_key, polled_at, max(field_value) FILTER (field_name = 'gain') AS gain,
         max(field_value) FILTER (field_name = 'offset') AS shift,
         max(field_value) FILTER (field_name = 'unit') AS unit
  FROM hash_polls GROUP BY ALL)
SELECT msg_id, polled_at AT TIME ZONE 'UTC' AS calibrated_at, unit,
       CASE WHEN isfinite(point_value) AND regexp_full_match(coalesce(gain, '1'), '-?\d+(\.\d+)?')
                 AND regexp_full_match(coalesce(shift, '0'), '-?\d+(\.\d+)?')
            THEN point_value * coalesce(gain, '1')::DOUBLE + coalesce(shift, '0')::DOUBLE END AS calibrated_value
FROM point_readings
LEFT JOIN hashes ON hash_key = 'calib:' || device_eam_code || '|' || collection_point_code
                AND polled_at <= arrived_at
QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY polled_at DESC) = 1
