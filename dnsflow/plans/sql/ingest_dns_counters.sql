SELECT 'dns:' || day AS counter_key, count(*) AS n FROM wrapped_events GROUP BY day
UNION ALL
SELECT 'dns:total' AS counter_key, count(*) AS n FROM wrapped_events HAVING count(*) > 0
