-- uses: held_states
SELECT device_eam_code, count(*) FILTER (machinestatus = 3 AND previous_status IS DISTINCT FROM 3) AS failures,
       sum(if(machinestatus = 1, until_ms - ts_ms, 0)) / 3600000 AS running_hours,
       sum(if(machinestatus = 3, until_ms - ts_ms, 0)) / 3600000 AS fault_hours,
       running_hours / nullif(failures, 0) AS mtbf_hours, fault_hours / nullif(failures, 0) AS mttr_hours
FROM held_states
GROUP BY device_eam_code
