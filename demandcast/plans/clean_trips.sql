-- Raw trips with a zone and a pickup time inside the file's month, plus month.
SELECT *, replace(load_month, '-', '_') AS month
FROM trips
WHERE (CASE WHEN PULocationID IS NULL THEN 'null_zone'
            WHEN tpep_pickup_datetime IS NULL THEN 'null_time'
            WHEN strftime(tpep_pickup_datetime, '%Y-%m') <> load_month THEN 'outside_month'
       END) IS NULL
