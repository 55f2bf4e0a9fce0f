SELECT level, regexp_replace(array_to_string(t[4:], ' '), '[0-9]+', '#', 'g') AS pattern, count(*) AS n_lines,
       make_timestamp(min(epoch_value) * 1000000) AS first_seen, make_timestamp(max(epoch_value) * 1000000) AS last_seen
FROM resolver_checked
WHERE len(t) >= 3 AND epoch_ok AND level IN ('error', 'warning')
GROUP BY 1, 2
