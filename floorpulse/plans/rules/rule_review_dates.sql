-- uses: dated_rules
SELECT row_id, CASE WHEN year(due) BETWEEN 1 AND 9999 THEN due END AS review_at,
       review_at < polled_at AT TIME ZONE 'UTC' AS overdue
FROM (SELECT *, try(start_time + CASE review_unit
                      WHEN 'YEAR' THEN to_years(review_count) WHEN 'MONTH' THEN to_months(review_count)
                      WHEN 'DAY' THEN to_days(review_count) WHEN 'HOUR' THEN to_hours(review_count) END) AS due
      FROM dated_rules)
