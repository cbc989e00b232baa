-- uses: report_usage
SELECT device_eam_code, charged AS machinestatus, sum(energy) AS energy_kwh,
       sum(energy) / nullif(sum(sum(energy)) OVER (PARTITION BY device_eam_code), 0) AS share
FROM (SELECT device_eam_code, energy, lag(machinestatus) OVER device AS charged,
             ts_ms - lag(ts_ms) OVER device AS gap
      FROM report_usage WINDOW device AS (PARTITION BY device_eam_code ORDER BY ts_ms))
WHERE charged IS NOT NULL AND gap <= 1800000
GROUP BY device_eam_code, charged
