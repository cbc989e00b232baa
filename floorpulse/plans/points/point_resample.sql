-- uses: samples
SELECT device_eam_code, collection_point_code, epoch_ms(grid_ms) AS grid_time, point_value AS held_value,
       point_value + (next_value - point_value) * (grid_ms - ts_ms) / (next_ms - ts_ms) AS linear_value
FROM (SELECT *, unnest(range(ts_ms // 30000 * 30000 + 30000, next_ms, 30000)) AS grid_ms
      FROM (SELECT *, lead(ts_ms) OVER series AS next_ms, lead(point_value) OVER series AS next_value
            FROM samples WINDOW series AS (PARTITION BY device_eam_code, collection_point_code ORDER BY ts_ms))
      WHERE next_ms - ts_ms <= 300000)
UNION ALL
SELECT device_eam_code, collection_point_code, epoch_ms(ts_ms), point_value, point_value
FROM samples
WHERE ts_ms % 30000 = 0
