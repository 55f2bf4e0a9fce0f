-- Wall-clock labels in America/New_York, following its daylight-saving rules.
WITH labelled AS (
    SELECT src_partition, src_offset, epoch_seconds,
           strftime(timezone('America/New_York', to_timestamp(epoch_seconds)), '%Y-%m-%d %H:%M:%S') AS event_time
    FROM resolver_events
)
SELECT src_partition, src_offset, epoch_seconds, event_time,
       left(event_time, 10) AS day,
       substr(event_time, 12, 2) || '_' || substr(event_time, 15, 2) AS hour_minute
FROM labelled
