SELECT *,
       CASE WHEN regexp_full_match(valid_from, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND valid_from >= '0001'
            THEN try_strptime(valid_from, '%Y-%m-%d %H:%M:%S') END AS start_time
FROM named_rule_polls
