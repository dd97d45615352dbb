WITH files AS (
    SELECT file_path, split_part(file_path, '/', 1) AS topic, count(*) AS line_count,
           min(modified_at) AS written_at, list(line_text ORDER BY line_no) AS texts
    FROM landed_lines
    WHERE regexp_matches(line_text, '[^\s\v]') AND NOT regexp_matches(file_path, '(^|/)[_.]')
    GROUP BY file_path
)
SELECT file_path, topic, line_count,
       first(file_path) OVER (PARTITION BY topic, texts ORDER BY written_at, file_path)
           AS original_path,
       original_path <> file_path AS is_replay
FROM files
