WITH served AS (
    SELECT DISTINCT topic, floor(epoch(scheduled_at) / 300)::BIGINT AS slot
    FROM producer_runs WHERE started_at IS NOT NULL
)
SELECT topic, make_timestamp((slot + 1) * 300000000) AS gap_start,
       make_timestamp(later * 300000000) AS gap_end, later - slot - 1 AS missed_slots
FROM (SELECT *, lead(slot) OVER (PARTITION BY topic ORDER BY slot) AS later FROM served)
WHERE later > slot + 1
