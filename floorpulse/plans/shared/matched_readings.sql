SELECT reading.*, rule.* EXCLUDE (point_id)
FROM (SELECT *, device_eam_code || '|' || collection_point_code AS point_id
      FROM point_readings WHERE length(collection_point_set) < 2) reading
LEFT JOIN alarm_rule_polls rule ON rule.point_id = reading.point_id AND polled_at <= arrived_at
QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY polled_at DESC, row_id DESC) = 1
