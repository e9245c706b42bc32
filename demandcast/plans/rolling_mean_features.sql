-- Each zone's mean count over the up to 24 and 168 preceding rows within the month.
WITH fact AS (
    SELECT replace(load_month, '-', '_') AS month,
           PULocationID AS zone_id,
           date_trunc('hour', tpep_pickup_datetime) AS ts_hour,
           count(*) AS pickups
    FROM trips
    GROUP BY ALL
)
SELECT month, zone_id, ts_hour, pickups,
       avg(pickups) OVER (PARTITION BY month, zone_id ORDER BY ts_hour NULLS FIRST ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS roll24_mean,
       avg(pickups) OVER (PARTITION BY month, zone_id ORDER BY ts_hour NULLS FIRST ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING) AS roll168_mean
FROM fact
