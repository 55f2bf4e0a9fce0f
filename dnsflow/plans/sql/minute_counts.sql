SELECT day, hour_minute, count(*) AS n FROM resolver_events GROUP BY day, hour_minute
