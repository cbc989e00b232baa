SELECT msg_id, arrived_at, position::INT AS position, e.uuid, e.timestamp AS ts_ms, unnest(e.tags),
       e.metrics.status.machinestatus, e.metrics.status.userstatus, e.metrics.production,
       e.metrics.meters, e.metrics.meters[1].energy.activeEnergy AS active_energy,
       list_sum([m.totalPower.totalActivePower FOR m IN e.metrics.meters
                 IF isfinite(m.totalPower.totalActivePower)]) AS kw
FROM (SELECT msg_id, arrived_at, unnest(batch) AS e, generate_subscripts(batch, 1) AS position
      FROM telemetry_batches)
