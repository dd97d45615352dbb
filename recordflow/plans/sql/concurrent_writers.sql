WITH writes AS (SELECT DISTINCT * FROM batch_log WHERE phase = 'done')
SELECT a.topic, a.batch_id, a.writer,
       make_timestamp(epoch_us(a.batch_at)) AS batch_at,
       make_timestamp(epoch_us(a.logged_at)) AS ended_at,
       count(*) AS clashes
FROM writes a JOIN writes b
  ON a.topic = b.topic AND a.writer <> b.writer
 AND a.batch_at < b.logged_at AND b.batch_at < a.logged_at
GROUP BY ALL
