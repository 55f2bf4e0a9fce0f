-- Per client and day: A, AAAA and other lookups and the AAAA share.
SELECT client_ip, day,
       count(*) AS n_lines,
       count(*) FILTER (WHERE record_type = 'A') AS n_a,
       count(*) FILTER (WHERE record_type = 'AAAA') AS n_aaaa,
       count(*) - count(*) FILTER (WHERE record_type = 'A') - count(*) FILTER (WHERE record_type = 'AAAA') AS n_other,
       count(*) FILTER (WHERE record_type = 'AAAA') / count(*) AS aaaa_share
FROM resolver_events
GROUP BY client_ip, day
