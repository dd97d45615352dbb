SELECT topic, time_bucket(INTERVAL 5 MINUTE, make_timestamp(epoch_us(msg_time))) AS window_start,
       count(*) AS deliveries,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
       coalesce(max(octet_length(msg_value)), 0) AS max_bytes
FROM topic_messages GROUP BY ALL
