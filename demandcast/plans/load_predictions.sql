-- The forest's stored predictions for month 2016_01 and zone 237, every run.
SELECT ts_hour, y AS y_true, y_hat AS y_pred
FROM forecast_predictions
WHERE month = '2016_01' AND zone_id = 237 AND model = 'rf'
