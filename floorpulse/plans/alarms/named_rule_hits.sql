SELECT msg_id, name AS rule_name, device_eam_code, collection_point_code, point_value,
       CASE WHEN point_value > upper_limit::DOUBLE THEN 'high'
            WHEN point_value < lower_limit::DOUBLE THEN 'low' END AS side,
       if(side = 'high', upper_limit, lower_limit) AS limit_value
FROM (SELECT *, coalesce(rule_name, '') AS name
      FROM point_readings JOIN named_rule_polls
        ON equipment = device_eam_code AND unique_id = collection_point_code AND polled_at <= arrived_at
      QUALIFY row_number() OVER (PARTITION BY msg_id, name ORDER BY polled_at DESC, row_id DESC) = 1)
WHERE isfinite(point_value) AND side IS NOT NULL
