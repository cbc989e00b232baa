-- uses: messages
SELECT * EXCLUDE (entries), [[e.value FOR e IN entries IF e.key = n][-1] FOR n IN metric_names] AS metric_values
FROM (SELECT msg_id, uuid, ts_ms, device_eam_code, [upper(e.key) FOR e IN entries] AS points,
             list_sort(list_distinct([e.key FOR e IN entries])) AS metric_names, entries
      FROM messages)
