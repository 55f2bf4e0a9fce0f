SELECT row_key, arg_max(message, (src_partition, src_offset)) AS message
FROM keyed_checked
WHERE status = 'ok'
GROUP BY row_key
