WITH pauses AS (
    SELECT topic, sent, sent - lag(sent) OVER (PARTITION BY topic ORDER BY sent) AS pause
    FROM (SELECT topic, epoch_us(msg_time) AS sent FROM topic_messages)
), numbered AS (
    SELECT *, count(*) FILTER (pause > 60000000) OVER (PARTITION BY topic ORDER BY sent) AS burst
    FROM pauses
)
SELECT topic, make_timestamp(min(sent)) AS first_at, make_timestamp(max(sent)) AS last_at,
       count(*) AS deliveries
FROM numbered GROUP BY topic, burst
