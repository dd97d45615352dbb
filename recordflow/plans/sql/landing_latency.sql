WITH delays AS (
    SELECT m.topic, epoch_us(min(c.committed_at)) - epoch_us(m.msg_time) AS delay
    FROM topic_messages m LEFT JOIN checkpoint_offsets c
      ON m.topic = c.topic AND m.msg_partition = c.msg_partition
     AND c.start_offset <= m.msg_offset AND m.msg_offset < c.end_offset
    GROUP BY m.topic, m.msg_partition, m.msg_offset, m.msg_time
), sorted AS (
    SELECT topic, count(delay) AS landed, count(*) - count(delay) AS waiting,
           list(delay ORDER BY delay) FILTER (delay IS NOT NULL) AS rising
    FROM delays GROUP BY topic
)
SELECT topic, landed, waiting,
       rising[(50 * landed + 99) // 100] AS p50_us,
       rising[(95 * landed + 99) // 100] AS p95_us,
       rising[landed] AS max_us
FROM sorted
