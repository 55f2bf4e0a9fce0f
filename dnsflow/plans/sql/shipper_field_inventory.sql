-- Top-level keys of the shipper envelopes that are JSON objects.
WITH objects AS (
    SELECT doc FROM shipper_json WHERE coalesce(json_type(doc) = 'OBJECT', false)
), members AS (
    SELECT m.key AS field, m.type AS value_type FROM objects, json_each(objects.doc) AS m
)
SELECT field,
       CAST(count(*) AS BIGINT) AS n_records,
       CAST(count(*) FILTER (WHERE value_type = 'NULL') AS BIGINT) AS n_null
FROM members
GROUP BY field
