-- Per month and model, the metrics row with the highest split, then latest run_ts, then greatest run_id.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY month, model ORDER BY split_q DESC, run_ts DESC, run_id DESC) AS rn
    FROM forecast_metrics
)
SELECT model, month, split_q, rmse, used_rolling FROM ranked WHERE rn = 1
