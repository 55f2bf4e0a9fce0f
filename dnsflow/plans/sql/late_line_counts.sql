WITH delays AS (
    SELECT day, date_diff('day', CAST(day AS DATE), CAST(ingest_utc AS DATE)) AS delay
    FROM resolver_events
)
SELECT day,
       count(*) AS n_lines,
       count(*) FILTER (WHERE delay > 0) AS n_late,
       CAST(coalesce(max(delay) FILTER (WHERE delay > 0), 0) AS INTEGER) AS max_delay_days
FROM delays
GROUP BY day
