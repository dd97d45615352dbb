WITH candidates AS (
    SELECT postcode, min(found_by) AS found_by, md5(postcode) AS digest
    FROM (SELECT postcode, 'directory' AS found_by FROM postal_areas
          UNION ALL SELECT unnest(['', 'None']), 'guess'
          UNION ALL SELECT right('0000' || number, width), 'guess'
                    FROM range(100000) numbers(number), range(1, 6) widths(width))
    GROUP BY postcode
)
SELECT zip, records, postcode, found_by
FROM (SELECT zip, count(*) AS records FROM flat_users WHERE zip IS NOT NULL GROUP BY zip)
LEFT JOIN candidates
  ON zip = (('0x' || digest[:16])::UBIGINT::UHUGEINT * 18446744073709551616::UHUGEINT
            + ('0x' || digest[17:])::UBIGINT::UHUGEINT)::VARCHAR
