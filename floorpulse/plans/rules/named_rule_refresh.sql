UNPIVOT (
  SELECT concat('rule:', equipment, ':', unique_id, ':', rule_name) AS rule_key,
         coalesce(COLUMNS(* EXCLUDE (row_id, polled_at))::VARCHAR, '')
  FROM named_rule_polls
  QUALIFY row_number() OVER (PARTITION BY rule_key ORDER BY polled_at DESC, row_id DESC) = 1)
ON COLUMNS(* EXCLUDE (rule_key)) INTO NAME field_name VALUE field_text
