-- uses: reports, meter_steps
SELECT reports.*, coalesce(energy, 0) AS energy, coalesce(metered, false) AS metered,
       greatest(production::BIGINT - lag(production IGNORE NULLS)
                OVER (PARTITION BY device_eam_code ORDER BY ts_ms), 0) AS made
FROM reports
LEFT JOIN (SELECT device_eam_code, ts_ms, sum(greatest(energy, 0)) AS energy, bool_or(metered) AS metered
           FROM meter_steps GROUP BY ALL) USING (device_eam_code, ts_ms)
