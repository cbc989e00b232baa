-- uses: held_states
WITH pieces AS (
  SELECT device_eam_code, machinestatus, epoch_ms(day_ms)::DATE AS day,
         least(until_ms, day_ms + 86400000) - greatest(ts_ms, day_ms) AS ms
  FROM (SELECT *, (ts_ms // 86400000 + unnest([0, 1])) * 86400000 AS day_ms FROM held_states))
SELECT device_eam_code, day, sum(ms)::BIGINT AS observed_ms,
       sum(if(machinestatus = 0, ms, 0))::BIGINT AS off_ms,
       sum(if(machinestatus = 1, ms, 0))::BIGINT AS running_ms,
       sum(if(machinestatus = 2, ms, 0))::BIGINT AS idle_ms,
       sum(if(machinestatus = 3, ms, 0))::BIGINT AS fault_ms,
       sum(if(machinestatus = 4, ms, 0))::BIGINT AS setup_ms,
       running_ms / observed_ms AS utilization
FROM pieces
WHERE ms > 0
GROUP BY device_eam_code, day
