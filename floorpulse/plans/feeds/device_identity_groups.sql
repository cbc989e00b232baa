-- uses: elements, messages
WITH RECURSIVE links AS (
  SELECT * FROM (SELECT device_eam_code AS asset, device_code AS controller FROM elements
                 UNION SELECT device_eam_code, tags['device_code'] FROM messages)
  WHERE asset <> '' AND controller <> ''),
reached AS (
  SELECT asset AS origin, asset FROM links
  UNION
  SELECT origin, far.asset FROM reached JOIN links near USING (asset) JOIN links far USING (controller)),
members AS (
  SELECT 'asset' AS kind, asset AS code, min(origin) AS group_id FROM reached GROUP BY asset
  UNION ALL
  SELECT 'controller', controller, min(origin) FROM reached JOIN links USING (asset) GROUP BY controller)
SELECT *, count(*) FILTER (kind = 'asset') OVER (PARTITION BY group_id) AS assets,
       count(*) FILTER (kind = 'controller') OVER (PARTITION BY group_id) AS controllers
FROM members
