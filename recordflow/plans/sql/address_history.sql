WITH seen AS (
    SELECT *, lower(trim(email, ' ')) AS email_key, [address, city, nation, zip] AS place
    FROM flat_users WHERE trim(email, ' ') <> '' AND seen_at IS NOT NULL
), compared AS (
    SELECT *, place IS DISTINCT FROM lag(place)
                  OVER (PARTITION BY email_key ORDER BY seen_at, record_id) AS moved
    FROM seen
), numbered AS (
    SELECT *, count(*) FILTER (moved)
                  OVER (PARTITION BY email_key ORDER BY seen_at, record_id) AS version_no
    FROM compared
)
SELECT email_key, version_no, address, city, nation, zip,
       make_timestamp(epoch_us(min(seen_at))) AS valid_from,
       lead(valid_from) OVER (PARTITION BY email_key ORDER BY version_no) AS valid_to,
       count(*) AS sightings
FROM numbered GROUP BY email_key, version_no, address, city, nation, zip
