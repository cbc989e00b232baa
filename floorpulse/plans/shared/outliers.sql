-- uses: samples
SELECT device_eam_code, collection_point_code, ts_ms, point_value, list_avg(baseline) AS baseline_mean,
       list_stddev_samp(baseline) AS baseline_stddev, (point_value - baseline_mean) / baseline_stddev AS z_score
FROM (SELECT *, list(point_value) OVER (PARTITION BY device_eam_code, collection_point_code ORDER BY ts_ms
                                        ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS baseline
      FROM samples)
WHERE len(baseline) = 20 AND list_min(baseline) < list_max(baseline) AND abs(z_score) > 4.000001
