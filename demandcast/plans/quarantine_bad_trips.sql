-- Every raw trip with month and the reason a clean load rejects it (NULL if clean).
SELECT *, replace(load_month, '-', '_') AS month,
       CASE WHEN PULocationID IS NULL THEN 'null_zone'
            WHEN tpep_pickup_datetime IS NULL THEN 'null_time'
            WHEN strftime(tpep_pickup_datetime, '%Y-%m') <> load_month THEN 'outside_month'
       END AS reason
FROM trips
