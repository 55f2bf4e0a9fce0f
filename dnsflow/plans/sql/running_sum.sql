-- Total per counter key over distinct records; a null amount adds 0.
SELECT counter_key, CAST(sum(coalesce(amount, 0)) AS BIGINT) AS total
FROM (SELECT DISTINCT src_partition, src_offset, counter_key, amount FROM counter_increments)
GROUP BY counter_key
