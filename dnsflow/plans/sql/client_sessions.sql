-- Sessions per client: a line more than 1800 s after the client's previous one starts a new session.
WITH gaps AS (
    SELECT client_ip, epoch_seconds, query_name,
           CASE WHEN lag(epoch_seconds) OVER (PARTITION BY client_ip ORDER BY epoch_seconds) IS NULL
                  OR epoch_seconds - lag(epoch_seconds) OVER (PARTITION BY client_ip ORDER BY epoch_seconds) > 1800
                THEN 1 ELSE 0 END AS is_start
    FROM resolver_events
), numbered AS (
    SELECT *, sum(is_start) OVER (PARTITION BY client_ip ORDER BY epoch_seconds
                                  RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
    FROM gaps
)
SELECT client_ip,
       make_timestamp(min(epoch_seconds) * 1000000) AS session_start,
       make_timestamp(max(epoch_seconds) * 1000000) AS session_end,
       CAST(count(*) AS BIGINT) AS n_lines,
       CAST(count(DISTINCT query_name) AS BIGINT) AS n_names
FROM numbered
GROUP BY client_ip, session_no
