-- Each zone's count 1, 24 and 168 rows earlier within the month.
WITH fact AS (
    SELECT replace(load_month, '-', '_') AS month,
           PULocationID AS zone_id,
           date_trunc('hour', tpep_pickup_datetime) AS ts_hour,
           count(*) AS pickups
    FROM trips
    GROUP BY ALL
)
SELECT month, zone_id, ts_hour, pickups,
       lag(pickups, 1) OVER (PARTITION BY month, zone_id ORDER BY ts_hour NULLS FIRST) AS lag1,
       lag(pickups, 24) OVER (PARTITION BY month, zone_id ORDER BY ts_hour NULLS FIRST) AS lag24,
       lag(pickups, 168) OVER (PARTITION BY month, zone_id ORDER BY ts_hour NULLS FIRST) AS lag168
FROM fact
