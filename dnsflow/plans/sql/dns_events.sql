SELECT src_partition, src_offset, epoch_seconds, event_time, day, hour_minute,
       level, client_ip, query_name, ip_version, message
FROM resolver_events
