-- Diebold-Mariano test of the chosen forest and linear runs per month and zone, with 24 lags.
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
), losses AS (
    SELECT month, zone_id, ts_hour, (y_true - y_pred_lr) ^ 2 - (y_true - y_pred_rf) ^ 2 AS d
    FROM aligned WHERE zone_id IS NOT NULL AND y_pred_lr IS NOT NULL
), centred AS (
    SELECT month, zone_id, d, d - avg(d) OVER (PARTITION BY month, zone_id) AS c,
           row_number() OVER (PARTITION BY month, zone_id ORDER BY ts_hour) AS i
    FROM losses
), sizes AS (
    SELECT month, zone_id, count(*) AS n, avg(d) AS mean_diff, min(d) < max(d) AS varies FROM centred GROUP BY ALL
), spread AS (
    SELECT a.month, a.zone_id, sum(a.c * b.c * CASE WHEN a.i = b.i THEN 1 ELSE 2 * (1 - (a.i - b.i) / 25.0) END) AS v
    FROM centred a JOIN centred b ON a.month = b.month AND a.zone_id = b.zone_id AND a.i - b.i BETWEEN 0 AND 24
    GROUP BY ALL
), tested AS (
    SELECT month, zone_id, n, mean_diff, CASE WHEN n > 24 AND varies THEN mean_diff / sqrt(v / n / n) END AS statistic
    FROM sizes JOIN spread USING (month, zone_id)
)
SELECT *, CASE WHEN statistic > 1.96 THEN 'rf' WHEN statistic < -1.96 THEN 'lr' END AS better FROM tested
