WITH arrivals AS (
    SELECT epoch_us(ingest_utc) // 1000000 AS batch_id, 'dns:' || day AS day_key FROM resolver_events
)
SELECT batch_id, day_key AS counter_key, count(*) AS delta FROM arrivals GROUP BY 1, 2
UNION ALL
SELECT batch_id, 'dns:total', count(*) FROM arrivals GROUP BY 1
