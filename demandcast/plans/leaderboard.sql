-- Each model's latest RMSE for month 2016_01, rounded to 2 places with halves to even.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY month, model ORDER BY split_q DESC, run_ts DESC, run_id DESC) AS rn
    FROM forecast_metrics
)
SELECT model, round_even(rmse, 2) AS rmse FROM ranked WHERE rn = 1 AND month = '2016_01'
