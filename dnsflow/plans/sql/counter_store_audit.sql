WITH recount AS (
    SELECT 'dns:' || day AS counter_key, count(*) AS counted FROM resolver_events GROUP BY 1
    UNION ALL
    SELECT 'dns:total', count(*) FROM resolver_events HAVING count(*) > 0
),
store AS (
    SELECT counter_key, CAST(sum(coalesce(amount, 0)) AS BIGINT) AS stored
    FROM (SELECT DISTINCT src_partition, src_offset, counter_key, amount FROM counter_increments)
    WHERE starts_with(counter_key, 'dns:')
    GROUP BY 1
)
SELECT counter_key, stored, counted, coalesce(stored, 0) - coalesce(counted, 0) AS drift
FROM store
FULL JOIN recount USING (counter_key)
