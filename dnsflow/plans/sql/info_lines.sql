SELECT src_partition, src_offset, value AS message
FROM resolver_checked
WHERE value IS NOT NULL AND len(t) >= 3 AND level = 'info'
