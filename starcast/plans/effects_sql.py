"""Reference SQL for the jobs in ``effects``."""

from starcast.plans.shared_sql import HISTORY_CTE, model, nested_split, scored

ITEM_EFFECTS = (
    f"WITH {HISTORY_CTE}, {model(lam=0)} SELECT item_id, n_i, s, b_i FROM item_fx"
)

REGULARIZED_ITEM_EFFECTS = (
    f"WITH {HISTORY_CTE}, {model()} SELECT item_id, n_i, b_i FROM item_fx"
)

USER_EFFECTS = (
    f"WITH {HISTORY_CTE}, {model(lam=0)} SELECT user_id, n_u, b_u FROM user_fx"
)

REGULARIZED_USER_EFFECTS = (
    f"WITH {HISTORY_CTE}, {model()} SELECT user_id, n_u, b_u FROM user_fx"
)

PREDICT_TEST_RATINGS = f"""
WITH {HISTORY_CTE}, {nested_split()},
{model("train", 0, "plain_")}, {scored("test", "plain_")}, {model("train")}, {scored("test")}
SELECT rating_id, plain.user_id, plain.item_id, plain.rating, plain.mu AS pred_mean,
       plain.mu + plain.b_i AS pred_item, plain.pred AS pred_item_user,
       scored.mu + scored.b_i AS pred_reg_item, scored.pred AS pred_reg_item_user
FROM plain_scored AS plain JOIN scored USING (rating_id)"""
