WITH checked AS (
    SELECT record_id,
           CASE WHEN coalesce(name, gender, address, city, nation, zip, email) IS NULL
                 AND coalesce(latitude, longitude) IS NULL THEN 'empty_record'
           ELSE concat_ws(',',
               if(list_contains(string_split_regex(concat_ws(' ', name, address), '[ ,.]'), 'None'),
                  'printed_null', NULL),
               if(regexp_full_match(zip, '[0-9]{1,39}'), NULL, 'bad_zip'),
               -- Parquet statistics leave out NaN, so DuckDB may take a range test alone for true.
               if(isfinite(latitude + longitude) AND abs(latitude) <= 90 AND abs(longitude) <= 180,
                  NULL, 'bad_coordinates'),
               if(NOT regexp_full_match(email, '[^@\s\v]+@[^@\s\v]+'), 'bad_email', NULL)
           ) END AS faults
    FROM flat_users
)
SELECT record_id, faults = '' AS valid, faults FROM checked
