-- uses: held_states
WITH active AS (
  SELECT coalesce(plant_code, '') AS plant, coalesce(proline_code, '') AS line, device_eam_code, ts_ms, until_ms
  FROM held_states WHERE machinestatus IN (1, 3, 4) AND until_ms > ts_ms),
periods AS (
  SELECT plant, line, device_eam_code, min(ts_ms) AS start_ms, max(until_ms) AS end_ms
  FROM (SELECT *, until_ms - sum(until_ms - ts_ms) OVER device AS inactive_so_far
        FROM active WINDOW device AS (PARTITION BY plant, line, device_eam_code ORDER BY ts_ms))
  GROUP BY plant, line, device_eam_code, inactive_so_far),
stretches AS (
  SELECT *, lead(instant) OVER (PARTITION BY plant, line ORDER BY instant) - instant AS length_ms
  FROM (SELECT DISTINCT plant, line,
               unnest([start_ms, end_ms] || range(start_ms // 86400000 * 86400000, end_ms, 86400000)) AS instant
        FROM periods)),
held_back AS (
  SELECT plant, line, instant, length_ms, first(device_eam_code ORDER BY start_ms - end_ms, device_eam_code) AS device
  FROM stretches JOIN periods USING (plant, line)
  WHERE start_ms <= instant AND instant < end_ms
  GROUP BY ALL)
SELECT *, bottleneck_ms / sum(bottleneck_ms) OVER (PARTITION BY plant_code, proline_code, day) AS share
FROM (SELECT plant AS plant_code, line AS proline_code, epoch_ms(instant)::DATE AS day, device AS device_eam_code,
             sum(length_ms)::BIGINT AS bottleneck_ms
      FROM held_back GROUP BY ALL)
