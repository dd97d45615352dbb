SELECT run_id, seq::INT AS seq, url,
       make_timestamp(epoch_us(started_at) + (seq - 1) * interval_s * 1000000) AS due_at
FROM (SELECT *, unnest(range(1, duration_s // interval_s + 1)) AS seq
      FROM producer_runs WHERE duration_s > 0 AND interval_s > 0)
