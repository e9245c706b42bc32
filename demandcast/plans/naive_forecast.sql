-- The count 24 rows earlier in the same zone and month as forecast.
WITH fact AS (
    SELECT replace(load_month, '-', '_') AS month,
           PULocationID AS zone_id,
           date_trunc('hour', tpep_pickup_datetime) AS ts_hour,
           count(*) AS pickups
    FROM trips
    GROUP BY ALL
), naive AS (
    SELECT month, zone_id, ts_hour, CAST(pickups AS DOUBLE) AS y,
           CAST(lag(pickups, 24) OVER (PARTITION BY month, zone_id ORDER BY ts_hour NULLS FIRST) AS DOUBLE) AS y_hat
    FROM fact
)
SELECT * FROM naive WHERE y_hat IS NOT NULL
