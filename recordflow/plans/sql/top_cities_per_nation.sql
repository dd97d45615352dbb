WITH cities AS (
    SELECT nation, city, count(DISTINCT lower(trim(email, ' '))) AS people
    FROM flat_users WHERE trim(email, ' ') <> '' AND nation IS NOT NULL AND city IS NOT NULL
    GROUP BY ALL
)
SELECT nation,
       (row_number() OVER (PARTITION BY nation ORDER BY people DESC, city))::INT AS city_rank,
       city, people, people / sum(people) OVER (PARTITION BY nation) AS share
FROM cities QUALIFY city_rank <= 5
