WITH named AS (
    SELECT DISTINCT client_ip, lower(query_name) AS name, response_code FROM lookup_events WHERE side = 'reply'
),
known AS (SELECT DISTINCT name FROM named WHERE response_code = 'NOERROR'),
missing AS (
    SELECT DISTINCT client_ip, name FROM named WHERE response_code = 'NXDOMAIN' AND name NOT IN (SELECT name FROM known)
),
known_pairs AS (
    SELECT substr(name, i, 1) AS a, substr(name, i + 1, 1) AS b FROM known, range(1, length(name)) r(i)
),
pair_counts AS (SELECT a, b, count(*) AS n FROM known_pairs GROUP BY a, b),
first_counts AS (SELECT a, count(*) AS n_first FROM known_pairs GROUP BY a),
letters AS (SELECT count(DISTINCT substr(name, i, 1)) + 1 AS v FROM known, range(1, length(name) + 1) r(i)),
surprises AS (
    SELECT name, avg(-log2((coalesce(n, 0) + 1) / (coalesce(n_first, 0) + v))) AS surprise
    FROM (SELECT name, substr(name, i, 1) AS a, substr(name, i + 1, 1) AS b
          FROM (SELECT DISTINCT name FROM missing), range(1, length(name)) r(i))
    LEFT JOIN pair_counts USING (a, b) LEFT JOIN first_counts USING (a), letters
    GROUP BY name
)
SELECT client_ip, count(*) AS n_missing, avg(coalesce(surprise, 0)) AS surprise
FROM missing LEFT JOIN surprises USING (name)
GROUP BY client_ip
