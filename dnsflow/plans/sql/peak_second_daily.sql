WITH per_second AS (
    SELECT day, epoch_seconds, count(*) AS n FROM resolver_events GROUP BY day, epoch_seconds
), ranked AS (
    SELECT *, sum(n) OVER (PARTITION BY day) AS n_lines,
           row_number() OVER (PARTITION BY day ORDER BY n DESC, epoch_seconds) AS r
    FROM per_second
)
SELECT day, n_lines, n AS peak_n, make_timestamp(epoch_seconds * 1000000) AS peak_second
FROM ranked
WHERE r = 1
