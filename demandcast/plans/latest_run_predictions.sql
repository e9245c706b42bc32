-- Rows of each month and model's chosen run (highest split, latest run_ts, greatest run_id), once.
WITH runs AS (
    SELECT month, model, run_id, max(split_q) AS split_q, max(run_ts) AS run_ts
    FROM forecast_predictions GROUP BY ALL
), chosen AS (
    SELECT run_id FROM (
        SELECT run_id, row_number() OVER (PARTITION BY month, model ORDER BY split_q DESC, run_ts DESC, run_id DESC) AS rn
        FROM runs
    ) WHERE rn = 1
), latest AS (
    SELECT DISTINCT p.* FROM forecast_predictions p WHERE p.run_id IN (SELECT run_id FROM chosen)
)
SELECT run_id, run_ts, zone_id, ts_hour, y, y_hat, month, split_q, model FROM latest
