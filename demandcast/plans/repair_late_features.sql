-- Feature rows that are new or differ once trips found in another loaded month's file count in their own month.
WITH trip AS (
    SELECT replace(load_month, '-', '_') AS file_month, strftime(tpep_pickup_datetime, '%Y_%m') AS month,
           PULocationID AS zone_id, date_trunc('hour', tpep_pickup_datetime) AS ts_hour
    FROM trips
    WHERE PULocationID IS NOT NULL AND tpep_pickup_datetime IS NOT NULL
), counts AS (
    SELECT false AS repaired, month, zone_id, ts_hour, count(*) AS pickups FROM trip WHERE month = file_month GROUP BY ALL
    UNION ALL
    SELECT true, month, zone_id, ts_hour, count(*) FROM trip WHERE month IN (SELECT replace(load_month, '-', '_') FROM trips) GROUP BY ALL
), features AS (
    SELECT *, lag(pickups, 1) OVER s AS lag1, lag(pickups, 24) OVER s AS lag24, lag(pickups, 168) OVER s AS lag168,
           avg(pickups) OVER (s ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS roll24_mean,
           avg(pickups) OVER (s ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING) AS roll168_mean
    FROM counts
    WINDOW s AS (PARTITION BY repaired, month, zone_id ORDER BY ts_hour)
)
SELECT a.month, a.zone_id, a.ts_hour, a.pickups,
       CAST(hour(a.ts_hour) AS INTEGER) AS hour,
       CAST(dayofweek(a.ts_hour) + 1 AS INTEGER) AS dow,
       CASE WHEN dayofweek(a.ts_hour) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend,
       a.lag1, a.lag24, a.lag168, a.roll24_mean, a.roll168_mean,
       CASE WHEN b.month IS NULL THEN 'new' ELSE 'changed' END AS change
FROM (FROM features WHERE repaired) a
LEFT JOIN (FROM features WHERE NOT repaired) b USING (month, zone_id, ts_hour)
WHERE b.month IS NULL
   OR (a.pickups, a.lag1, a.lag24, a.lag168) IS DISTINCT FROM (b.pickups, b.lag1, b.lag24, b.lag168)
   OR abs(a.roll24_mean - b.roll24_mean) > 1e-9 OR (a.roll24_mean IS NULL) <> (b.roll24_mean IS NULL)
   OR abs(a.roll168_mean - b.roll168_mean) > 1e-9 OR (a.roll168_mean IS NULL) <> (b.roll168_mean IS NULL)
