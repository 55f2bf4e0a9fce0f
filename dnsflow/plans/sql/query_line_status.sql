SELECT src_partition, src_offset, status FROM resolver_checked
