"""Reference SQL for the jobs in ``serving``."""

from starcast.plans.shared_sql import (
    EVENTS_CTE,
    GRID_CTE,
    HISTORY_CTE,
    model,
    nested_split,
    scored,
    sweep_cte,
)


def _parameters_sql(prefix: str) -> str:
    return f"""(SELECT 'mean' AS kind, 0::BIGINT AS id, mu AS value, n_fitted AS n FROM {prefix}overall UNION ALL
                SELECT 'item', item_id, b_i, n_i FROM {prefix}item_fx UNION ALL
                SELECT 'user', user_id, b_u, n_u FROM {prefix}user_fx)"""


TRAIN_AND_SAVE_MODEL = f"""
WITH {HISTORY_CTE}, {nested_split()}, {GRID_CTE}, {sweep_cte("on_test", "train", "test")},
chosen AS (SELECT lam FROM on_test ORDER BY round(rmse, 9), lam LIMIT 1), {model("dev", "(SELECT lam FROM chosen)")}
SELECT * FROM {_parameters_sql("")}, chosen"""

SCORE_WITH_SAVED_MODEL = f"""
WITH {HISTORY_CTE}, {model()}, {scored("score_requests")}
SELECT request_id, user_id, item_id, pred, fallback_pred FROM scored"""

REFRESH_SAVED_MODEL = f"""
WITH {HISTORY_CTE}, {EVENTS_CTE},
together AS (SELECT user_id, item_id, rating FROM history UNION ALL SELECT user_id, item_id, rating FROM feed),
{model(prefix="old_")}, {model("together", prefix="new_")}
SELECT kind, id, later.n, earlier.value AS old_value, later.value AS new_value
FROM {_parameters_sql("new_")} AS later LEFT JOIN {_parameters_sql("old_")} AS earlier USING (kind, id)"""
