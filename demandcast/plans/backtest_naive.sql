-- Seasonal-naive RMSE per load month on the time-ordered holdout (split 0.8).
WITH fact AS (
    SELECT replace(load_month, '-', '_') AS month,
           PULocationID AS zone_id,
           date_trunc('hour', tpep_pickup_datetime) AS ts_hour,
           count(*) AS pickups
    FROM trips
    GROUP BY ALL
), naive AS (
    SELECT month, zone_id, ts_hour,
           CAST(pickups AS DOUBLE) AS y,
           CAST(lag(pickups, 24) OVER (PARTITION BY month, zone_id ORDER BY ts_hour NULLS FIRST) AS DOUBLE) AS y_hat
    FROM fact
), forecastable AS (
    SELECT * FROM naive WHERE y_hat IS NOT NULL
), ranked AS (
    SELECT month, ts_hour,
           row_number() OVER (PARTITION BY month ORDER BY ts_hour NULLS FIRST) AS pos,
           count(*) OVER (PARTITION BY month) AS n
    FROM forecastable
), cut AS (
    SELECT month, ts_hour AS cutoff
    FROM ranked
    WHERE pos = greatest(1, ceil(CAST(0.8 AS DOUBLE) * n))
)
SELECT f.month,
       CAST(0.8 AS DOUBLE) AS split_q,
       c.cutoff,
       count(*) FILTER (WHERE f.ts_hour <= c.cutoff) AS n_train,
       count(*) FILTER (WHERE f.ts_hour > c.cutoff) AS n_test,
       sqrt(avg((f.y - f.y_hat) ^ 2) FILTER (WHERE f.ts_hour > c.cutoff)) AS rmse
FROM forecastable f
JOIN cut c USING (month)
GROUP BY f.month, c.cutoff
