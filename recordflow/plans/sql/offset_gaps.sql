WITH saved AS (
    SELECT topic, msg_partition, max(end_offset) AS saved_offset
    FROM checkpoint_offsets WHERE committed_at IS NOT NULL GROUP BY ALL
), steps AS (
    SELECT *, lag(msg_offset) OVER (PARTITION BY topic, msg_partition ORDER BY msg_offset) AS earlier
    FROM (SELECT DISTINCT topic, msg_partition, msg_offset FROM topic_messages)
)
SELECT topic, msg_partition,
       coalesce(earlier + 1, saved_offset) AS first_missing,
       msg_offset - 1 AS last_missing,
       msg_offset - first_missing AS missing_count,
       if(earlier IS NULL, 'expired', 'hole') AS kind
FROM steps LEFT JOIN saved USING (topic, msg_partition)
WHERE first_missing < msg_offset
