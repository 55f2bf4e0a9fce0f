SELECT src_partition, src_offset, shipped_at, msg_type, host, client_ip, query_name, record_type,
       row_key, message
FROM shipper_ok
