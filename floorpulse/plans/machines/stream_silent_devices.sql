-- uses: elements
SELECT device_eam_code, arrived_at AT TIME ZONE 'UTC' AS last_heard, next_at AT TIME ZONE 'UTC' AS heard_again,
       silent_us // 1000 AS silent_ms
FROM (SELECT *, lead(arrived_at) OVER (PARTITION BY device_eam_code ORDER BY arrived_at) AS next_at,
             epoch_us(coalesce(next_at, (SELECT max(arrived_at) FROM telemetry_batches)))
               - epoch_us(arrived_at) AS silent_us
      FROM (SELECT DISTINCT device_eam_code, arrived_at FROM elements WHERE device_eam_code <> ''))
WHERE silent_us > 3600000000
