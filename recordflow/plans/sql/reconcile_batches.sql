WITH batches AS (
    SELECT topic, batch_id, sum(end_offset - start_offset)::BIGINT AS expected_rows,
           bool_and(committed_at IS NOT NULL) AS committed, min(planned_at) AS planned_at
    FROM checkpoint_offsets GROUP BY topic, batch_id
), logged AS (
    SELECT topic, batch_id, sum(record_count)::BIGINT AS claimed
    FROM (SELECT DISTINCT * FROM batch_log WHERE phase = 'done') GROUP BY ALL
), owners AS (
    SELECT topic, first(batch_id ORDER BY planned_at DESC, batch_id DESC) AS batch_id
    FROM landed_lines JOIN batches
      ON topic = split_part(file_path, '/', 1) AND planned_at <= modified_at
    WHERE regexp_matches(line_text, '[^\s\v]') AND NOT regexp_matches(file_path, '(^|/)[_.]')
    GROUP BY topic, file_path, line_no
), landed AS (
    SELECT topic, batch_id, count(*) AS lines FROM owners GROUP BY ALL
)
SELECT topic, batch_id, expected_rows, committed,
       coalesce(claimed, 0) AS logged_rows, coalesce(lines, 0) AS landed_rows,
       CASE sign(landed_rows - expected_rows)
           WHEN 0 THEN 'ok' WHEN 1 THEN 'surplus' ELSE 'short' END AS status
FROM batches LEFT JOIN logged USING (topic, batch_id) LEFT JOIN landed USING (topic, batch_id)
