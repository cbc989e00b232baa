-- uses: elements
SELECT msg_id, position, device_eam_code, userstatus,
       format('{:08b}', userstatus::BIGINT & 4294967295) AS bits
FROM elements
