-- uses: held_states
SELECT device_eam_code, epoch_ms(min(ts_ms)) AS start_time, epoch_ms(max(until_ms)) AS end_time,
       machinestatus, count(*) AS reports
FROM (SELECT *, count(*) FILTER (machinestatus <> previous_status OR ts_ms - previous_ms > 1800000)
                OVER (PARTITION BY device_eam_code ORDER BY ts_ms) AS run
      FROM held_states)
GROUP BY device_eam_code, machinestatus, run
