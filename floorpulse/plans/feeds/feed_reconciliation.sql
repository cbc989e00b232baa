-- uses: elements, messages
WITH mentions AS (
  SELECT device_eam_code, 'report' AS place FROM elements
  UNION ALL SELECT device_eam_code, 'message' FROM messages
  UNION ALL SELECT device_eam_code, 'reading' FROM point_readings
  UNION ALL SELECT equipment, 'whitelist' FROM whitelist_polls
            WHERE polled_at = (SELECT max(polled_at) FROM whitelist_polls)),
codes AS (
  SELECT device_eam_code, count(*) FILTER (place = 'report') AS reports,
         count(*) FILTER (place = 'message') AS messages, count(*) FILTER (place = 'reading') AS readings,
         bool_or(place = 'whitelist') AS whitelisted
  FROM mentions WHERE device_eam_code <> '' GROUP BY ALL)
SELECT own.*, other.device_eam_code AS likely_code
FROM codes own
LEFT JOIN codes other ON other.device_eam_code = upper(trim(own.device_eam_code, ' '))
                     AND other.device_eam_code <> own.device_eam_code
