-- uses: samples
SELECT device_eam_code, collection_point_code, epoch_ms(min(ts_ms)) AS start_time,
       epoch_ms(max(ts_ms)) AS end_time, point_value AS stuck_value, count(*) AS samples
FROM (SELECT *, row_number() OVER (PARTITION BY device_eam_code, collection_point_code ORDER BY ts_ms)
                - row_number() OVER (PARTITION BY device_eam_code, collection_point_code, point_value
                                     ORDER BY ts_ms) AS run
      FROM samples
      QUALIFY count(DISTINCT point_value) OVER (PARTITION BY device_eam_code, collection_point_code) > 2)
GROUP BY device_eam_code, collection_point_code, point_value, run
HAVING count(*) >= 10
