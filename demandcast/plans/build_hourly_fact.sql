-- Hourly fact of load month 2016_01.
WITH fact AS (
    SELECT replace(load_month, '-', '_') AS month,
           PULocationID AS zone_id,
           date_trunc('hour', tpep_pickup_datetime) AS ts_hour,
           count(*) AS pickups
    FROM trips
    GROUP BY ALL
)
SELECT month, zone_id, ts_hour, pickups FROM fact WHERE month = '2016_01'
