-- uses: timed_messages
WITH stamps AS (
  SELECT DISTINCT coalesce(tags['device_code'], 'null') AS device_code, upper(md5(device_code))[:6] AS prefix, ts_ms
  FROM timed_messages)
SELECT device_code, prefix, count(*) OVER (PARTITION BY prefix) AS codes, count(*) AS row_keys,
       count(*) FILTER (writers > 1) AS contested_keys
FROM (SELECT *, count(*) OVER (PARTITION BY prefix, ts_ms) AS writers FROM stamps)
GROUP BY device_code, prefix
QUALIFY codes > 1
