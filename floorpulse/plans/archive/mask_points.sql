-- uses: messages, listings
SELECT * EXCLUDE (entries, listed),
       [if(list_contains(listed, upper(n)), [e.value FOR e IN entries IF e.key = n][-1], '')
        FOR n IN metric_names] AS metric_values
FROM (SELECT msg_id, uuid, ts_ms, device_eam_code,
             [upper(e.key) FOR e IN entries IF list_contains(listed, upper(e.key))] AS points,
             list_sort(list_distinct([e.key FOR e IN entries])) AS metric_names, entries, listed
      FROM messages JOIN listings USING (msg_id))
