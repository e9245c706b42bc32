-- Month, split and zone parameters of each request with defaults, and whether they are usable.
WITH r AS (
    SELECT request_id, target,
           coalesce(regexp_replace(month_arg, '^\s+|\s+$', '', 'g'), '2015_01') AS s,
           split_arg, regexp_replace(split_arg, '^\s+|\s+$', '', 'g') AS split_t,
           zone_arg, regexp_replace(zone_arg, '^\s+|\s+$', '', 'g') AS zone_t
    FROM run_requests
), p AS (
    SELECT request_id, target, CASE WHEN contains(s, '_') THEN s ELSE replace(s, '-', '_') END AS month_u,
           CASE WHEN split_arg IS NULL THEN 0.8
                WHEN regexp_full_match(split_t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN CAST(split_t AS DOUBLE) END AS split_q,
           CASE WHEN zone_arg IS NULL THEN CAST(237 AS BIGINT)
                WHEN regexp_full_match(zone_t, '[+-]?[0-9]+') THEN try_cast(zone_t AS BIGINT) END AS zone_id
    FROM r
)
SELECT *, coalesce(split_q IS NOT NULL AND zone_id IS NOT NULL AND split_q BETWEEN 0 AND 1, false) AS valid
FROM p
