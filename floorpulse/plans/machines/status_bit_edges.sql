-- uses: reports
WITH flags AS (
  SELECT device_eam_code, "bit"::INT AS "bit", (userstatus::BIGINT >> "bit") & 1 AS flag,
         lag(flag) OVER (PARTITION BY device_eam_code, "bit" ORDER BY ts_ms) AS was
  FROM (SELECT *, unnest(range(32)) AS "bit" FROM reports WHERE userstatus IS NOT NULL))
SELECT device_eam_code, "bit", count(*) FILTER (flag = 1) AS set_reports,
       count(*) FILTER (flag > was) AS switched_on, count(*) FILTER (flag < was) AS switched_off
FROM flags
GROUP BY ALL
HAVING set_reports > 0
