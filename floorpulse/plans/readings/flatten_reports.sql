-- uses: elements
SELECT * EXCLUDE (arrived_at, meters, active_energy, kw) RENAME (ts_ms AS "timestamp"),
       unnest(meters[1], recursive := true)
FROM elements
