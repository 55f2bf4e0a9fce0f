SELECT src_partition, src_offset, status FROM shipper_checked
