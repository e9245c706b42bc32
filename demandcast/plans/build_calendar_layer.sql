-- Gold layer of load month 2016_01: the fact with calendar columns.
WITH fact AS (
    SELECT replace(load_month, '-', '_') AS month,
           PULocationID AS zone_id,
           date_trunc('hour', tpep_pickup_datetime) AS ts_hour,
           count(*) AS pickups
    FROM trips
    GROUP BY ALL
)
SELECT month, zone_id, ts_hour, pickups,
       CAST(hour(ts_hour) AS INTEGER) AS hour,
       CAST(dayofweek(ts_hour) + 1 AS INTEGER) AS dow,
       CASE WHEN dayofweek(ts_hour) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend
FROM fact WHERE month = '2016_01'
