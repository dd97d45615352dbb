WITH saved AS (
    SELECT topic, msg_partition, max(end_offset) FILTER (committed_at IS NOT NULL) AS saved_offset
    FROM checkpoint_offsets GROUP BY ALL
), marked AS (
    SELECT *, msg_offset >= coalesce(saved_offset, msg_offset) AS pending
    FROM (SELECT DISTINCT * FROM topic_messages) FULL JOIN saved USING (topic, msg_partition)
)
SELECT topic, msg_partition, saved_offset,
       max(msg_offset) + 1 AS next_offset,
       count(*) FILTER (pending) AS pending_messages,
       coalesce(sum(octet_length(msg_value)) FILTER (pending), 0)::BIGINT AS pending_bytes,
       make_timestamp(min(epoch_us(msg_time)) FILTER (pending)) AS oldest_pending_at
FROM marked GROUP BY ALL
