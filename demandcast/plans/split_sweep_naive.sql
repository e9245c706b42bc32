-- Seasonal-naive RMSE per month at split quantiles 0.5 to 0.9.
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
), forecastable AS (
    SELECT * FROM naive WHERE y_hat IS NOT NULL
), splits AS (
    SELECT * FROM (VALUES (0.5), (0.6), (0.7), (0.8), (0.9)) s(q)
), ranked AS (
    SELECT month, ts_hour,
           row_number() OVER (PARTITION BY month ORDER BY ts_hour NULLS FIRST) AS pos,
           count(*) OVER (PARTITION BY month) AS n
    FROM forecastable
), cut AS (
    SELECT r.month, CAST(s.q AS DOUBLE) AS split_q, r.ts_hour AS cutoff
    FROM ranked r JOIN splits s ON r.pos = greatest(1, ceil(CAST(s.q AS DOUBLE) * r.n))
)
SELECT c.month, c.split_q,
       count(*) FILTER (WHERE f.ts_hour > c.cutoff) AS n_test,
       sqrt(avg((f.y - f.y_hat) ^ 2) FILTER (WHERE f.ts_hour > c.cutoff)) AS rmse
FROM forecastable f JOIN cut c USING (month)
GROUP BY c.month, c.split_q
