-- uses: reports
SELECT *, if(lead(ts_ms) OVER device - ts_ms <= 1800000, lead(ts_ms) OVER device, ts_ms) AS until_ms,
       lag(machinestatus) OVER device AS previous_status, lag(ts_ms) OVER device AS previous_ms
FROM reports
WHERE machinestatus IS NOT NULL
WINDOW device AS (PARTITION BY device_eam_code ORDER BY ts_ms)
