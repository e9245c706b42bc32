-- Runs with a metrics row and no stored predictions.
SELECT DISTINCT run_id, run_ts, month, split_q, model
FROM forecast_metrics
WHERE run_id NOT IN (SELECT run_id FROM forecast_predictions)
