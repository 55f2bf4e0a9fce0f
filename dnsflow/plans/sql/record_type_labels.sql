SELECT record_type,
       any_value(ip_version) AS ip_version,
       any_value(CASE WHEN record_type = 'A' THEN 'IPV4' WHEN record_type = 'AAAA' THEN 'IPV6' ELSE record_type END) AS shipper_label,
       count(*) AS n
FROM resolver_events
GROUP BY record_type
