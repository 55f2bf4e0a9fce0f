SELECT src_partition, src_offset, status FROM keyed_checked
