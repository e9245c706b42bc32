-- The chosen forest run's rows with the chosen linear run's prediction at the same hour.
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
), aligned AS (
    SELECT rf.month, rf.zone_id, rf.ts_hour, rf.y AS y_true, rf.y_hat AS y_pred_rf, lr.y_hat AS y_pred_lr
    FROM (SELECT * FROM latest WHERE model = 'rf') rf
    LEFT JOIN (SELECT * FROM latest WHERE model = 'lr') lr
      ON rf.month = lr.month AND rf.zone_id IS NOT DISTINCT FROM lr.zone_id AND rf.ts_hour = lr.ts_hour
)
SELECT * FROM aligned
