-- uses: reports
SELECT device_eam_code, ts_ms, day, place, coalesce(m.meterId, '') AS meter_id,
       unnest(m, recursive := true)
FROM (SELECT *, unnest(meters) AS m, generate_subscripts(meters, 1) AS place FROM reports)
