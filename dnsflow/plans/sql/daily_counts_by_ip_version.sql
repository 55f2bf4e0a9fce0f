SELECT day, ip_version, count(*) AS n FROM resolver_events GROUP BY day, ip_version
