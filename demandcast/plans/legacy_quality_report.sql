-- Per older-layout month: rows, NULL time texts, unparsable time texts, NULL zones.
SELECT replace(load_month, '-', '_') AS month,
       count(*) AS n_rows,
       count(*) FILTER (WHERE pickup_datetime IS NULL) AS n_time_null_input,
       count(*) FILTER (WHERE pickup_datetime IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(pickup_datetime, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-5][0-9](\.[0-9]+)?')
                THEN try_cast(replace(regexp_replace(pickup_datetime, '^\s+|\s+$', '', 'g'), 'T', ' ') AS TIMESTAMP) END) IS NULL) AS n_time_unparsed,
       count(*) FILTER (WHERE pu_location_id IS NULL) AS n_zone_null
FROM legacy_trips
GROUP BY 1
