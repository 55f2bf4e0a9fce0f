SELECT row_key, arg_max(message, (src_partition, src_offset)) AS message
FROM shipper_ok
GROUP BY row_key
