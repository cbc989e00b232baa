-- uses: samples
SELECT device_eam_code, collection_point_code, grain,
       date_trunc(grain, epoch_ms(ts_ms))::TIMESTAMP AS bucket_start, count(*) AS samples,
       min(point_value) AS min_value, max(point_value) AS max_value, avg(point_value) AS mean_value,
       arg_min(point_value, ts_ms) AS first_value, arg_max(point_value, ts_ms) AS last_value
FROM (SELECT *, unnest(['minute', 'hour', 'day']) AS grain FROM samples)
GROUP BY ALL
