-- Records, null payloads and distinct payloads per text topic.
WITH recs AS (
    SELECT DISTINCT 'resolver_lines' AS topic, src_partition, src_offset, value FROM resolver_lines
    UNION ALL
    SELECT DISTINCT 'keyed_records', src_partition, src_offset, value FROM keyed_records
    UNION ALL
    SELECT DISTINCT 'shipper_records', src_partition, src_offset, value FROM shipper_records
    UNION ALL
    SELECT DISTINCT 'wrapped_records', src_partition, src_offset, value FROM wrapped_records
)
SELECT topic,
       CAST(count(*) AS BIGINT) AS n_records,
       CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) AS n_null,
       CAST(count(DISTINCT value) AS BIGINT) AS n_distinct_values
FROM recs
GROUP BY topic
