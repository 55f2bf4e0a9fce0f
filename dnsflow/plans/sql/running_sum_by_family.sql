-- Running-sum totals rolled up by the part of the key before its first colon.
SELECT
    CASE WHEN strpos(counter_key, ':') > 0 THEN left(counter_key, strpos(counter_key, ':') - 1)
         ELSE counter_key END AS family,
    CAST(count(DISTINCT counter_key) AS BIGINT) AS n_keys,
    CAST(count(*) AS BIGINT) AS n_records,
    CAST(sum(coalesce(amount, 0)) AS BIGINT) AS total
FROM (SELECT DISTINCT src_partition, src_offset, counter_key, amount FROM counter_increments)
GROUP BY 1
