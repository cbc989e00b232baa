SELECT *, tags['device_eam_code'] AS device_eam_code,
       coalesce(flatten([map_entries(g) FOR g IN map_values(metrics)]), []) AS entries
FROM device_messages
