-- Each stored run's RMSE per zone (NULL zones together) and over all its rows, exact repeats once.
WITH rows_ AS (
    SELECT DISTINCT run_id, model, month, split_q, zone_id, ts_hour, y, y_hat FROM forecast_predictions
)
SELECT run_id, 'zone' AS level, zone_id, model, month, split_q, count(*) AS n, sqrt(avg((y - y_hat) ^ 2)) AS rmse
FROM rows_ GROUP BY run_id, model, month, split_q, zone_id
UNION ALL
SELECT run_id, 'run', CAST(NULL AS BIGINT), model, month, split_q, count(*), sqrt(avg((y - y_hat) ^ 2))
FROM rows_ GROUP BY run_id, model, month, split_q
