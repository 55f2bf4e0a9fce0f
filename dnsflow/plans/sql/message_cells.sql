-- One wide-column cell per message-table row: fileInfo:message.
SELECT encode(row_key) AS "row", 'fileInfo' AS family, 'message' AS qualifier, encode(message) AS cell
FROM (
    SELECT row_key, arg_max(message, (src_partition, src_offset)) AS message
    FROM keyed_checked
    WHERE status = 'ok'
    GROUP BY row_key
)
