-- Underscore and dash forms of each request's month argument (NULL means 2015_01).
WITH r AS (
    SELECT request_id, coalesce(regexp_replace(month_arg, '^\s+|\s+$', '', 'g'), '2015_01') AS s
    FROM run_requests
)
SELECT request_id,
       CASE WHEN contains(s, '_') THEN s ELSE replace(s, '-', '_') END AS month_u,
       CASE WHEN contains(s, '_') THEN replace(s, '_', '-') ELSE s END AS month_d
FROM r
