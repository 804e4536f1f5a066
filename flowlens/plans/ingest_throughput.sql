-- Distinct messages per one-minute arrival window and per second.
SELECT time_bucket(INTERVAL 60 SECOND, timezone('UTC', arrival_time)) AS window_start,
       count(*) AS messages, count(*) / 60.0 AS per_second
FROM (SELECT DISTINCT msg_partition, msg_offset, arrival_time FROM flow_messages)
GROUP BY 1
