-- Requested months that feature-building targets need and no raw trips exist for.
WITH r AS (
    SELECT coalesce(regexp_replace(month_arg, '^\s+|\s+$', '', 'g'), '2015_01') AS s
    FROM run_requests
    WHERE target IN ('all', 'etl', 'baseline', 'run-lr', 'run-rf', 'ml')
), wanted AS (
    SELECT CASE WHEN contains(s, '_') THEN s ELSE replace(s, '-', '_') END AS month_u FROM r
), loaded AS (
    SELECT DISTINCT replace(load_month, '-', '_') AS month_u FROM trips
    UNION
    SELECT DISTINCT replace(load_month, '-', '_') FROM legacy_trips
)
SELECT month_u, count(*) AS n_requests
FROM wanted
WHERE month_u NOT IN (SELECT month_u FROM loaded)
GROUP BY month_u
