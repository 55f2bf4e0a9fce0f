WITH counts AS (
    SELECT day, query_name, count(*) AS n FROM resolver_events GROUP BY day, query_name
), ranked AS (
    SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY n DESC, query_name) AS INTEGER) AS rank,
           query_name, n
    FROM counts
)
SELECT day, rank, query_name, n FROM ranked WHERE rank <= 10
