WITH members AS (
    SELECT *, (city, zip, gender) AS traits,
           count(*) OVER (PARTITION BY nation, city, zip, gender) AS size
    FROM (SELECT DISTINCT nation, city, zip, gender, lower(trim(email, ' ')) AS person
          FROM flat_users WHERE trim(email, ' ') <> '')
)
SELECT nation, count(DISTINCT traits) AS group_count,
       count(*) FILTER (size = 1) AS single_groups,
       count(DISTINCT traits) FILTER (size < 5) AS small_groups,
       count(DISTINCT person) AS people,
       count(DISTINCT person) FILTER (size < 5) AS people_at_risk
FROM members GROUP BY nation
