-- Dense hourly series: zero-count hours between each zone's first and last hour in the month.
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
SELECT month, zone_id, ts_hour, pickups FROM dense
