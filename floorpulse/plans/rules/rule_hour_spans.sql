-- uses: dated_rules
SELECT row_id,
       CASE WHEN year(shifted) BETWEEN 1 AND 9999 THEN strftime(shifted, '%Y-%m-%d %H:%M:%S') END AS shifted_time
FROM (SELECT row_id, CASE direction WHEN 'after' THEN 1 WHEN 'befour' THEN -1 END AS way,
             CASE WHEN regexp_full_match(span_hours, '-?\d+(\.\d+)?')
                  THEN try(start_time + to_minutes(way * trunc(span_hours::DOUBLE * 60)::BIGINT)) END AS shifted
      FROM dated_rules)
