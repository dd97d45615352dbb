WITH behind AS (
    SELECT topic,
           max(sent) OVER (PARTITION BY topic, msg_partition ORDER BY msg_offset) - sent AS late_us
    FROM (SELECT DISTINCT topic, msg_partition, msg_offset, epoch_us(msg_time) AS sent
          FROM topic_messages)
)
SELECT topic, count(*) AS messages,
       count(*) FILTER (late_us > 0) AS late,
       count(*) FILTER (late_us > 60000000) AS over_minute,
       count(*) FILTER (late_us > 3600000000) AS over_hour,
       count(*) FILTER (late_us > 86400000000) AS over_day,
       max(late_us) AS max_late_us
FROM behind GROUP BY topic
