-- uses: matched_readings
SELECT msg_id, point_id, point_value, upper_limit,
       coalesce(isfinite(point_value) AND point_value > upper_limit, false) AS breach
FROM matched_readings
WHERE row_id IS NOT NULL
