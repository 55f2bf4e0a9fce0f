-- Names with at least one percent of all accepted lines, with their exact share.
WITH counts AS (
    SELECT query_name, count(*) AS n FROM resolver_events GROUP BY query_name
)
SELECT query_name, n / (SELECT sum(n) FROM counts) AS share
FROM counts
WHERE n / (SELECT sum(n) FROM counts) >= 0.01
