"""Reference SQL for the job in ``promotion``."""

from starcast.plans.shared_sql import (
    EVENTS_CTE,
    GRID_CTE,
    HISTORY_CTE,
    model,
    rmse,
    scored,
    sweep_cte,
)

RETRAIN_AND_PROMOTE = f"""
WITH {HISTORY_CTE}, {EVENTS_CTE}, {GRID_CTE},
aged AS (SELECT *, (epoch_us(max(received_at) OVER ()) - epoch_us(received_at)) // 604800000000 AS weeks FROM feed),
early AS (FROM history UNION ALL BY NAME FROM aged WHERE weeks >= 2), tuning AS (FROM aged WHERE weeks = 1),
enlarged AS (FROM early UNION ALL BY NAME FROM tuning), latest AS (FROM aged WHERE weeks = 0),
{sweep_cte("tried", "early", "tuning")},
chosen AS (
    SELECT lam FROM grid LEFT JOIN tuning ON true
    LEFT JOIN tried_items USING (lam, item_id) LEFT JOIN tried_users USING (lam, user_id),
    (SELECT coalesce(avg(rating), 0) AS mean FROM early) GROUP BY lam
    ORDER BY round({rmse("mean + coalesce(b_i, 0) + coalesce(b_u, 0)")}, 9), lam LIMIT 1),
{model(prefix="old_")}, {scored("latest", "old_")},
{model("enlarged", "(SELECT lam FROM chosen)", "new_")}, {scored("latest", "new_")},
compared(model, lam, n_fitted, n_scored, rmse) AS (
    SELECT 'deployed', 3::DOUBLE, (SELECT count(*) FROM history), count(*), {rmse("coalesce(fallback_pred, 0)")}
    FROM old_scored UNION ALL
    SELECT 'candidate', (FROM chosen), (SELECT count(*) FROM enlarged), count(*), {rmse("coalesce(fallback_pred, 0)")}
    FROM new_scored)
SELECT *, row_number() OVER (ORDER BY round(rmse, 9), model DESC) = 1 AS is_live FROM compared"""
