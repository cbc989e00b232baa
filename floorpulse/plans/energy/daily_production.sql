-- uses: reports
SELECT device_eam_code, day, coalesce(product_code, '') AS product_code,
       sum(greatest(step, 0))::BIGINT AS units, count(*) AS reports, count(*) FILTER (step < 0) AS resets
FROM (SELECT *, production::BIGINT - lag(production) OVER (PARTITION BY device_eam_code ORDER BY ts_ms) AS step
      FROM reports WHERE production IS NOT NULL)
GROUP BY 1, 2, 3
