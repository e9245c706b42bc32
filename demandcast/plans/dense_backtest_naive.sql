-- Same-hour-yesterday RMSE per month on the dense series, split 0.8.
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
), naive AS (
    SELECT month, zone_id, ts_hour, CAST(pickups AS DOUBLE) AS y,
           CAST(lag(pickups, 24) OVER (PARTITION BY month, zone_id ORDER BY ts_hour NULLS FIRST) AS DOUBLE) AS y_hat
    FROM dense
), forecastable AS (
    SELECT * FROM naive WHERE y_hat IS NOT NULL
), ranked AS (
    SELECT month, ts_hour,
           row_number() OVER (PARTITION BY month ORDER BY ts_hour) AS pos,
           count(*) OVER (PARTITION BY month) AS n
    FROM forecastable
), cut AS (
    SELECT month, ts_hour AS cutoff FROM ranked WHERE pos = greatest(1, ceil(CAST(0.8 AS DOUBLE) * n))
)
SELECT f.month,
       count(*) FILTER (WHERE f.ts_hour > c.cutoff) AS n_test,
       sqrt(avg((f.y - f.y_hat) ^ 2) FILTER (WHERE f.ts_hour > c.cutoff)) AS rmse
FROM forecastable f JOIN cut c USING (month)
GROUP BY f.month
