-- uses: report_usage
SELECT device_eam_code, count(*) AS hours, regr_intercept(kwh, units) AS base_kwh,
       regr_slope(kwh, units) AS kwh_per_unit, if(min(kwh) < max(kwh), regr_r2(kwh, units), NULL) AS r_squared
FROM (SELECT device_eam_code, sum(energy) AS kwh, sum(made) AS units
      FROM report_usage WHERE metered GROUP BY device_eam_code, ts_ms // 3600000)
GROUP BY device_eam_code
HAVING count(*) >= 5 AND min(units) < max(units)
