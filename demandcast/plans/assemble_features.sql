-- Model input: rows with all three lags and their eight features in order, as doubles.
WITH fact AS (
    SELECT replace(load_month, '-', '_') AS month, PULocationID AS zone_id,
           date_trunc('hour', tpep_pickup_datetime) AS ts_hour, count(*) AS pickups
    FROM trips GROUP BY ALL
), gold AS (
    SELECT month, zone_id, ts_hour, pickups,
           hour(ts_hour) AS hour, dayofweek(ts_hour) + 1 AS dow,
           CASE WHEN dayofweek(ts_hour) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend,
           lag(pickups, 1) OVER (PARTITION BY month, zone_id ORDER BY ts_hour NULLS FIRST) AS lag1,
           lag(pickups, 24) OVER (PARTITION BY month, zone_id ORDER BY ts_hour NULLS FIRST) AS lag24,
           lag(pickups, 168) OVER (PARTITION BY month, zone_id ORDER BY ts_hour NULLS FIRST) AS lag168,
           avg(pickups) OVER (PARTITION BY month, zone_id ORDER BY ts_hour NULLS FIRST ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS roll24_mean,
           avg(pickups) OVER (PARTITION BY month, zone_id ORDER BY ts_hour NULLS FIRST ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING) AS roll168_mean
    FROM fact
)
SELECT month, zone_id, ts_hour, CAST(pickups AS DOUBLE) AS label,
       CAST([hour, dow, is_weekend, lag1, lag24, lag168, roll24_mean, roll168_mean] AS DOUBLE[]) AS features
FROM gold
WHERE lag1 IS NOT NULL AND lag24 IS NOT NULL AND lag168 IS NOT NULL
