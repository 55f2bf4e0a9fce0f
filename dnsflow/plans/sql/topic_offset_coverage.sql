-- Offset range, rows, records and gaps per topic table and partition.
WITH rows_ AS (
    SELECT 'resolver_lines' AS topic, src_partition, src_offset FROM resolver_lines
    UNION ALL SELECT 'keyed_records', src_partition, src_offset FROM keyed_records
    UNION ALL SELECT 'shipper_records', src_partition, src_offset FROM shipper_records
    UNION ALL SELECT 'wrapped_records', src_partition, src_offset FROM wrapped_records
    UNION ALL SELECT 'counter_increments', src_partition, src_offset FROM counter_increments
)
SELECT topic, src_partition,
       CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT src_offset) AS BIGINT) AS n_records,
       min(src_offset) AS min_offset,
       max(src_offset) AS max_offset,
       CAST(max(src_offset) - min(src_offset) + 1 - count(DISTINCT src_offset) AS BIGINT) AS n_missing
FROM rows_
GROUP BY topic, src_partition
