WITH local_days AS (
    SELECT strftime(timezone('Asia/Shanghai', to_timestamp(epoch_seconds)), '%Y-%m-%d') AS day
    FROM resolver_events
)
SELECT 'dns:' || day AS counter_key, count(*) AS n FROM local_days GROUP BY day
UNION ALL
SELECT 'dns:total' AS counter_key, count(*) AS n FROM local_days HAVING count(*) > 0
