-- Per load month: rows, rows rejected per reason, clean rows.
WITH labelled AS (
    SELECT replace(load_month, '-', '_') AS month,
           CASE WHEN PULocationID IS NULL THEN 'null_zone'
            WHEN tpep_pickup_datetime IS NULL THEN 'null_time'
            WHEN strftime(tpep_pickup_datetime, '%Y-%m') <> load_month THEN 'outside_month'
       END AS reason
    FROM trips
)
SELECT month, count(*) AS n_rows,
       count(*) FILTER (WHERE reason = 'null_zone') AS n_null_zone,
       count(*) FILTER (WHERE reason = 'null_time') AS n_null_time,
       count(*) FILTER (WHERE reason = 'outside_month') AS n_outside_month,
       count(*) FILTER (WHERE reason IS NULL) AS n_clean
FROM labelled
GROUP BY month
