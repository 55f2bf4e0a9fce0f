SELECT host, CAST(count(*) AS BIGINT) AS n_records, CAST(count(DISTINCT row_key) AS BIGINT) AS n_row_keys
FROM shipper_ok
GROUP BY host
