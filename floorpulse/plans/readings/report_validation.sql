-- uses: elements
SELECT msg_id, position, problem, device_eam_code
FROM (
  SELECT *, unnest([
    if(coalesce(uuid, '') = '', 'no_uuid', NULL),
    if(device_code <> '' AND device_eam_code <> '', NULL, 'no_device'),
    if(ts_ms BETWEEN 1000000000000 AND 9999999999999, NULL, 'bad_time'),
    if(machinestatus BETWEEN 0 AND 4, NULL, 'bad_state'),
    if(production IS NULL, 'no_production', NULL),
    if(len(meters) > 0, NULL, 'no_meter')]) AS problem
  FROM elements)
WHERE problem IS NOT NULL
UNION
SELECT msg_id, position, 'bad_meter_value', device_eam_code
FROM (SELECT msg_id, position, device_eam_code, unnest(meters, recursive := true) FROM elements)
WHERE len(list_filter(list_value(*COLUMNS(* EXCLUDE (msg_id, position, device_eam_code, meterId))),
                      lambda x: isfinite(x))) < 19
