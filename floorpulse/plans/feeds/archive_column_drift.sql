WITH cells AS (
  SELECT arrived_at, 'tags' AS source, unnest(map_entries(tags)) AS cell FROM device_messages
  UNION ALL
  SELECT arrived_at, 'metrics.' || g.key, unnest(map_entries(g.value))
  FROM (SELECT arrived_at, unnest(map_entries(metrics)) AS g FROM device_messages))
SELECT *, count(*) OVER (PARTITION BY wide_column) > 1 AS collides
FROM (SELECT source, cell.key AS name, upper(replace(cell.key, '_', '')) AS wide_column, count(*) AS entries,
             count(*) FILTER (regexp_full_match(cell.value, '-?\d+(\.\d+)?')) AS numeric_entries,
             count(*) FILTER (coalesce(cell.value, '') = '') AS blank_entries,
             min(arrived_at) AT TIME ZONE 'UTC' AS first_seen, max(arrived_at) AT TIME ZONE 'UTC' AS last_seen
      FROM cells GROUP BY ALL)
