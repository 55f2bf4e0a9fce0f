SELECT src_partition, src_offset, envelope_status AS status,
       CASE WHEN envelope_status = 'ok' THEN line END AS line
FROM wrapped_unwrapped
