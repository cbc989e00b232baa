-- uses: dated_rules
SELECT row_id, CASE WHEN age_us >= 0 THEN (age_us // 86400000000)::INT END AS age_days
FROM (SELECT row_id, epoch_us(polled_at) - epoch_us(start_time) AS age_us FROM dated_rules)
