-- Hourly fact of the older-layout month, text times parsed, zone kept as int.
SELECT replace(load_month, '-', '_') AS month, pu_location_id AS zone_id,
       date_trunc('hour', CASE WHEN regexp_full_match(regexp_replace(pickup_datetime, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-5][0-9](\.[0-9]+)?')
                THEN try_cast(replace(regexp_replace(pickup_datetime, '^\s+|\s+$', '', 'g'), 'T', ' ') AS TIMESTAMP) END) AS ts_hour,
       count(*) AS pickups
FROM legacy_trips
GROUP BY ALL
