WITH accepted AS (
    SELECT *, md5(coalesce(location.postcode, 'None')) AS digest,
           list_transform(
               [location.coordinates.latitude, location.coordinates.longitude],
               lambda written: CASE WHEN regexp_full_match(
                   written,
                   '(?i)[\s\v]*[+-]?((\d(_?\d)*(\.(\d(_?\d)*)?)?|\.\d(_?\d)*)(e[+-]?\d(_?\d)*)?'
                   || '|inf|infinity|nan)[\s\v]*'
               ) THEN regexp_replace(written, '[\s\v_]', '', 'g')::DOUBLE END
           ) AS degrees
    FROM raw_users
    WHERE name IS NOT NULL AND location.street IS NOT NULL AND location.coordinates IS NOT NULL
)
SELECT raw_id,
       coalesce(name.title, 'None') || '. ' || coalesce(name.first, 'None') || ' '
           || coalesce(name.last, 'None') AS name,
       gender,
       coalesce(location.street.number, 'None') || ', '
           || coalesce(location.street.name, 'None') AS address,
       location.city AS city,
       location.country AS nation,
       (('0x' || digest[:16])::UBIGINT::UHUGEINT * 18446744073709551616::UHUGEINT
           + ('0x' || digest[17:])::UBIGINT::UHUGEINT)::VARCHAR AS zip,
       degrees[1] AS latitude,
       degrees[2] AS longitude,
       email
FROM accepted
