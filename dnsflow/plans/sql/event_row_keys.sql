SELECT row_key,
       CAST(count(*) AS BIGINT) AS n_lines,
       CAST(count(DISTINCT record_type) AS BIGINT) AS n_record_types
FROM wrapped_events
GROUP BY row_key
