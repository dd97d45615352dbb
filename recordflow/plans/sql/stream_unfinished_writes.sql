WITH writes AS (
    SELECT topic, batch_id, writer, batch_at,
           max(epoch_us(logged_at)) FILTER (phase = 'start') AS began,
           max(epoch_us(logged_at)) FILTER (phase = 'done') AS ended
    FROM batch_log WHERE phase IN ('start', 'done') GROUP BY ALL
)
SELECT topic, batch_id, writer, make_timestamp(epoch_us(batch_at)) AS batch_at,
       ended - began AS duration_us,
       CASE WHEN ended IS NULL THEN 'unfinished' WHEN began IS NULL THEN 'start_missing'
            WHEN ended - began > 900000000 THEN 'overdue' ELSE 'finished' END AS status
FROM writes
