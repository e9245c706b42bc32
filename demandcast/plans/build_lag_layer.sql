-- Gold_lag layer of load month 2016_01: calendar, row lags and rolling means within the month.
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
       CASE WHEN dayofweek(ts_hour) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend,
       lag(pickups, 1) OVER (PARTITION BY month, zone_id ORDER BY ts_hour NULLS FIRST) AS lag1,
       lag(pickups, 24) OVER (PARTITION BY month, zone_id ORDER BY ts_hour NULLS FIRST) AS lag24,
       lag(pickups, 168) OVER (PARTITION BY month, zone_id ORDER BY ts_hour NULLS FIRST) AS lag168,
       avg(pickups) OVER (PARTITION BY month, zone_id ORDER BY ts_hour NULLS FIRST ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS roll24_mean,
       avg(pickups) OVER (PARTITION BY month, zone_id ORDER BY ts_hour NULLS FIRST ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING) AS roll168_mean
FROM fact WHERE month = '2016_01'
