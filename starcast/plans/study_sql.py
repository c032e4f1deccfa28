"""Reference SQL for the jobs in ``study``."""

from starcast.plans.shared_sql import (
    GRID_CTE,
    HISTORY_CTE,
    TITLES_CTE,
    histogram_sql,
    is_best,
    model,
    nested_split,
    sweep_cte,
)

SWEEPS_CTES = f"""{sweep_cte("on_test", "train", "test")}, {sweep_cte("on_validation", "dev", "validation")},
    best_on_test AS (SELECT * FROM on_test QUALIFY {is_best("rmse")}),
    best_on_validation AS (SELECT * FROM on_validation QUALIFY {is_best("rmse")})"""
CURVES_CTES = f"{HISTORY_CTE}, {nested_split()}, {GRID_CTE}, {SWEEPS_CTES}"

SCORES_CTE = """scores(position, method, eval_set, lam, rmse, n_scored) AS (
    SELECT 1, 'mean', 'test', NULL::DOUBLE, rmse_mean, n_scored FROM on_test WHERE lam = 0 UNION ALL
    SELECT 2, 'item', 'test', lam, rmse_item, n_scored FROM on_test WHERE lam = 0 UNION ALL
    SELECT 3, 'item_user', 'test', lam, rmse, n_scored FROM on_test WHERE lam = 0 UNION ALL
    SELECT 4, 'regularized_item', 'test', lam, rmse_item, n_scored FROM on_test WHERE lam = 3 UNION ALL
    SELECT 5, 'regularized_item_user', 'test', min(lam), min(rmse), (SELECT count(*) FROM test)
    FROM best_on_test UNION ALL
    SELECT 6, 'final', 'validation', min(lam), min(rmse), (SELECT count(*) FROM validation) FROM best_on_validation)"""

MODEL_COMPARISON = (
    f"WITH {CURVES_CTES}, {SCORES_CTE} SELECT * EXCLUDE (position) FROM scores"
)

FINAL_VALIDATION = f"""
WITH {CURVES_CTES},
choices AS (SELECT 'tuned_on_validation' AS protocol, min(lam) AS lam FROM best_on_validation UNION ALL
            SELECT 'tuned_on_test', min(lam) FROM best_on_test)
SELECT protocol, lam, rmse, (SELECT count(*) FROM validation) AS n_scored
FROM choices LEFT JOIN on_validation USING (lam)"""

REPORT_FROM_SAVED_RESULTS = f"""
WITH {CURVES_CTES}, {SCORES_CTE}, {model("train")}, {TITLES_CTE}
SELECT 'mean' AS section, 1 AS position, NULL::VARCHAR AS label, mu AS value, n_fitted AS n FROM overall
UNION ALL SELECT 'scores', position, method, rmse, n_scored FROM scores
UNION ALL SELECT 'item_effect_histogram', bin, NULL, (lower + upper) / 2, n
FROM ({histogram_sql("SELECT s / n_i AS x FROM item_fx", 10)})
UNION ALL SELECT 'user_mean_histogram', bin, NULL, (lower + upper) / 2, n
FROM ({histogram_sql("SELECT avg(rating) AS x FROM train GROUP BY user_id", 30, min_values=100)})
UNION ALL SELECT 'top_items', row_number() OVER (ORDER BY round(b_i, 9) DESC, item_id)::INT AS rank, title, b_i, n_i
FROM item_fx LEFT JOIN titles USING (item_id) QUALIFY rank <= 10"""

CONFIGURED_STUDY_RUN = f"""
WITH {HISTORY_CTE}, {nested_split(first=(7, 7), second=(15, 11))},
grid AS (SELECT step::DOUBLE / 2 AS lam FROM range(1, 31) AS steps(step)), {SWEEPS_CTES},
names(position, split) AS (VALUES (1, 'train'), (2, 'test'), (3, 'dropped'), (4, 'validation')),
choices(position, lam) AS (SELECT 1, min(lam) FROM best_on_test UNION ALL SELECT 2, min(lam) FROM best_on_validation)
SELECT 'curve' AS section, (2 * lam)::INT AS position, lam, rmse AS value, n_scored AS n FROM on_test
UNION ALL SELECT 'splits', position, NULL, NULL, count(rating) FROM names LEFT JOIN labelled USING (split) GROUP BY 2
UNION ALL SELECT 'final', position, lam, rmse, (SELECT count(*) FROM validation)
FROM choices LEFT JOIN on_validation USING (lam)
UNION ALL SELECT 'active_users', bin, NULL, (lower + upper) / 2, n
FROM ({histogram_sql("SELECT avg(rating) AS x FROM train GROUP BY user_id HAVING count(*) >= 100", 30)})"""
