SELECT day, record_type, count(*) AS n FROM resolver_events GROUP BY day, record_type
