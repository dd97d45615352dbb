SELECT ['nation_gender', 'nation', 'gender', 'all'][grouping(nation, gender) + 1] AS level,
       nation, gender, count(*) AS records,
       count(DISTINCT nullif(lower(trim(email, ' ')), '')) AS people
FROM flat_users GROUP BY CUBE (nation, gender)
