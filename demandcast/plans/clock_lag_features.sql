-- Lags and rolling means in hours on the dense series (row offsets equal hours there).
WITH fact AS (
    SELECT replace(load_month, '-', '_') AS month,
           PULocationID AS zone_id,
           date_trunc('hour', tpep_pickup_datetime) AS ts_hour,
           count(*) AS pickups
    FROM trips
    GROUP BY ALL
), inside AS (
    SELECT * FROM fact
    WHERE zone_id IS NOT NULL AND ts_hour IS NOT NULL AND strftime(ts_hour, '%Y_%m') = month
), spans AS (
    SELECT month, zone_id, min(ts_hour) AS first_hour, max(ts_hour) AS last_hour FROM inside GROUP BY ALL
), grid AS (
    SELECT month, zone_id, unnest(generate_series(first_hour, last_hour, INTERVAL 1 HOUR)) AS ts_hour FROM spans
), dense AS (
    SELECT g.month, g.zone_id, g.ts_hour, coalesce(i.pickups, 0) AS pickups
    FROM grid g LEFT JOIN inside i USING (month, zone_id, ts_hour)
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
FROM dense
