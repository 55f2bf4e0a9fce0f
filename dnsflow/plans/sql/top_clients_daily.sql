WITH counts AS (
    SELECT day, client_ip, count(*) AS n FROM resolver_events GROUP BY day, client_ip
), ranked AS (
    SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY n DESC, client_ip) AS INTEGER) AS rank,
           client_ip, n
    FROM counts
)
SELECT day, rank, client_ip, n FROM ranked WHERE rank <= 10
