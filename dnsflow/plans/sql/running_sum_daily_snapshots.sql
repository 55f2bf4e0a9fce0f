-- Running total of each key at the end of every UTC arrival day with increments.
WITH recs AS (
    SELECT DISTINCT src_partition, src_offset, counter_key, amount,
           CAST(timezone('UTC', ingest_time) AS DATE) AS day
    FROM counter_increments
), daily AS (
    SELECT counter_key, day, sum(coalesce(amount, 0)) AS delta FROM recs GROUP BY counter_key, day
)
SELECT counter_key, day,
       CAST(sum(delta) OVER (PARTITION BY counter_key ORDER BY day) AS BIGINT) AS total
FROM daily
