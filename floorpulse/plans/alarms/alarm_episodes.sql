-- uses: matched_readings
WITH checked AS (
  SELECT point_id, ts_ms, point_value, point_value > upper_limit AS breach FROM matched_readings
  WHERE ts_ms BETWEEN 1000000000000 AND 9999999999999 AND isfinite(point_value) AND upper_limit IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY point_id, ts_ms ORDER BY msg_id DESC) = 1)
SELECT point_id, epoch_ms(min(ts_ms)) AS raised_at, epoch_ms(last(next_ms ORDER BY ts_ms)) AS cleared_at,
       count(*) AS breaches, max(point_value) AS peak_value
FROM (SELECT *, count_if(NOT breach) OVER point AS calm_so_far, lead(ts_ms) OVER point AS next_ms
      FROM checked WINDOW point AS (PARTITION BY point_id ORDER BY ts_ms))
WHERE breach
GROUP BY point_id, calm_so_far
