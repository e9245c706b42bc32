-- Gold_lag rows of every load month of both trip layouts.
WITH pickups AS (
    SELECT replace(load_month, '-', '_') AS month, PULocationID AS zone_id, tpep_pickup_datetime AS pickup_ts FROM trips
    UNION ALL
    SELECT replace(load_month, '-', '_'), CAST(pu_location_id AS BIGINT), CASE WHEN regexp_full_match(regexp_replace(pickup_datetime, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-5][0-9](\.[0-9]+)?')
                THEN try_cast(replace(regexp_replace(pickup_datetime, '^\s+|\s+$', '', 'g'), 'T', ' ') AS TIMESTAMP) END FROM legacy_trips
), fact AS (
    SELECT month, zone_id, date_trunc('hour', pickup_ts) AS ts_hour, count(*) AS pickups FROM pickups GROUP BY ALL
)
SELECT month, zone_id, ts_hour, pickups,
       CAST(hour(ts_hour) AS INTEGER) AS hour,
       CAST(dayofweek(ts_hour) + 1 AS INTEGER) AS dow,
       CASE WHEN dayofweek(ts_hour) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend,
       lag(pickups, 1) OVER (PARTITION BY month, zone_id ORDER BY ts_hour NULLS FIRST) AS lag1,
       lag(pickups, 24) OVER (PARTITION BY month, zone_id ORDER BY ts_hour NULLS FIRST) AS lag24,
       lag(pickups, 168) OVER (PARTITION BY month, zone_id ORDER BY ts_hour NULLS FIRST) AS lag168,
       avg(pickups) OVER (PARTITION BY month, zone_id ORDER BY ts_hour NULLS FIRST ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS roll24_mean,
       avg(pickups) OVER (PARTITION BY month, zone_id ORDER BY ts_hour NULLS FIRST ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING) AS roll168_mean
FROM fact
