WITH visits AS (
    SELECT *, seen_date = min(seen_date) OVER (PARTITION BY person) AS is_new
    FROM (SELECT DISTINCT lower(trim(email, ' ')) AS person,
                          make_timestamp(epoch_us(seen_at))::DATE AS seen_date
          FROM flat_users WHERE trim(email, ' ') <> '' AND seen_at IS NOT NULL)
)
SELECT seen_date, count(*) AS people, count(*) FILTER (is_new) AS new_people,
       count(*) FILTER (NOT is_new) AS returning_people,
       (sum(count(*) FILTER (is_new)) OVER (ORDER BY seen_date))::BIGINT AS total_people
FROM visits GROUP BY seen_date
