-- uses: samples
WITH held AS (
  SELECT *, least(ts_ms + 300000,
                  lead(ts_ms) OVER (PARTITION BY device_eam_code, collection_point_code ORDER BY ts_ms)) AS until_ms
  FROM samples),
pieces AS (
  SELECT *, least(until_ms, hour_ms + 3600000) - greatest(ts_ms, hour_ms) AS ms
  FROM (SELECT *, (ts_ms // 3600000 + unnest([0, 1])) * 3600000 AS hour_ms FROM held))
SELECT device_eam_code, collection_point_code, epoch_ms(hour_ms) AS hour_start, sum(ms)::BIGINT AS covered_ms,
       sum(point_value * ms) / sum(ms) AS weighted_mean
FROM pieces
WHERE ms > 0
GROUP BY ALL
