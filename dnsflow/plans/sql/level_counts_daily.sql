SELECT strftime(make_timestamp(epoch_value * 1000000), '%Y-%m-%d') AS day, level, count(*) AS n
FROM resolver_checked
WHERE len(t) >= 3 AND length(t[3]) > 0 AND epoch_ok
GROUP BY 1, 2
