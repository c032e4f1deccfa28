"""Reference SQL for the jobs in ``tuning``."""

from starcast.plans.shared_sql import (
    EVENTS_CTE,
    GRID_CTE,
    HISTORY_CTE,
    holdout_cte,
    identified,
    is_best,
    model,
    nested_split,
    rmse,
    scored,
    sweep_cte,
)

TEST_SWEEP_CTES = f"{HISTORY_CTE}, {nested_split()}, {GRID_CTE}, {sweep_cte('on_test', 'train', 'test')}"

SWEEP_ITEM = f"WITH {TEST_SWEEP_CTES} SELECT lam, rmse_item AS rmse, {is_best('rmse_item')} AS is_best FROM on_test"

SWEEP_ITEM_USER = f"WITH {TEST_SWEEP_CTES} SELECT lam, rmse, {is_best('rmse')} AS is_best FROM on_test"

TUNING_CURVES = f"""
WITH {TEST_SWEEP_CTES}, {sweep_cte("on_validation", "dev", "validation")}
SELECT 'item' AS curve, lam, rmse_item AS rmse, {is_best("rmse_item")} AS is_best FROM on_test
UNION ALL SELECT 'item_user', lam, rmse, {is_best("rmse")} FROM on_test
UNION ALL SELECT 'final', lam, rmse, {is_best("rmse")} FROM on_validation"""

SWEEP_SEPARATE_LAMBDAS = f"""
WITH {HISTORY_CTE}, {EVENTS_CTE}, {GRID_CTE}, {model()},
items AS (SELECT lam AS lam_item, item_id, mu + s / (n_i + lam) AS level FROM item_fx, overall, grid),
users AS (SELECT lam_item, user_id, count(*) AS n_u, sum(rating - level) AS rest
          FROM history JOIN items USING (item_id) GROUP BY ALL),
errors AS (SELECT lam_item, lam AS lam_user, {rmse("level + rest / (n_u + lam)")} AS rmse
           FROM feed JOIN items USING (item_id) JOIN users USING (lam_item, user_id), grid GROUP BY ALL)
SELECT lam_item, lam_user, rmse, {is_best("rmse", "lam_item, lam_user")} AS is_best
FROM (SELECT a.lam AS lam_item, b.lam AS lam_user FROM grid a, grid b) LEFT JOIN errors USING (lam_item, lam_user)"""


def _fold_sql(fold: int) -> str:
    train, test = (
        f"(SELECT * FROM folded WHERE fold {operator} {fold})"
        for operator in ("<>", "=")
    )
    return f"(WITH {sweep_cte('errors', train, test)} SELECT * FROM errors)"


CROSS_VALIDATE_LAMBDA = f"""
WITH {HISTORY_CTE}, {GRID_CTE},
folded AS MATERIALIZED (SELECT *, ('0x' || md5(user_id || ':' || item_id)[:8])::BIGINT % 5 AS fold FROM history),
pooled AS (
    SELECT lam, sum(n_scored)::BIGINT AS n_scored, sqrt(sum(n_scored * rmse * rmse) / sum(n_scored)) AS rmse,
           min(rmse) AS min_fold_rmse, max(rmse) AS max_fold_rmse
    FROM ({" UNION ALL ".join(map(_fold_sql, range(5)))}) GROUP BY lam)
SELECT *, {is_best("rmse")} AS is_best FROM pooled"""


def _holdout_trial_sql(seed: int) -> str:
    return f"""(
    WITH {holdout_cte("drawn", "identified", 20, seed)},
    train AS (SELECT * FROM drawn WHERE NOT held), test AS (SELECT * FROM drawn WHERE held AND known),
    {model("train", 0, "plain_")}, {scored("test", "plain_")}, {model("train")}, {scored("test")}
    SELECT {seed} AS seed, count(*) FILTER (NOT held) AS n_train, count(*) FILTER (held AND known) AS n_test,
           count(*) FILTER (held AND NOT known) AS n_dropped,
           (SELECT {rmse("pred")} FROM plain_scored) AS rmse_plain, (SELECT {rmse("pred")} FROM scored) AS rmse_shrunk
    FROM drawn)"""


REPEATED_HOLDOUT = f"WITH {HISTORY_CTE}, {identified()} {' UNION ALL '.join(map(_holdout_trial_sql, range(1, 6)))}"

YEARLY_BACKTEST = f"""
WITH {HISTORY_CTE},
dated AS (SELECT *, year(rated_at)::INT AS rated_year FROM history WHERE rated_at IS NOT NULL),
past AS (SELECT later.rated_year, user_id, item_id, rating
         FROM (SELECT DISTINCT rated_year FROM dated) AS later JOIN dated ON dated.rated_year < later.rated_year),
overall AS (SELECT rated_year, count(*) AS n_train, avg(rating) AS mu FROM past GROUP BY ALL),
items AS (SELECT rated_year, item_id, sum(rating - mu) / (count(*) + 3) AS b_i
          FROM past JOIN overall USING (rated_year) GROUP BY ALL),
users AS (SELECT rated_year, user_id, sum(rating - mu - b_i) / (count(*) + 3) AS b_u
          FROM past JOIN overall USING (rated_year) JOIN items USING (rated_year, item_id) GROUP BY ALL)
SELECT rated_year, n_train, count(b_i + b_u) AS n_scored, count(*) - count(b_i + b_u) AS n_cold,
       {rmse("mu + b_i + b_u")} AS rmse, {rmse("if(b_i + b_u IS NULL, NULL, mu)")} AS rmse_mean
FROM dated JOIN overall USING (rated_year)
LEFT JOIN items USING (rated_year, item_id) LEFT JOIN users USING (rated_year, user_id) GROUP BY ALL"""


def _history_window_sql(years: int) -> str:
    return f"""(
    WITH recent AS (SELECT * FROM history, (SELECT min(received_at) AS until FROM feed)
                    WHERE rated_at BETWEEN until - INTERVAL {years} YEARS AND until),
    {model("recent")}, {scored("feed")}
    SELECT {years} AS years, n_fitted AS n_train, count(*) - count(pred) AS n_cold, {rmse("fallback_pred")} AS rmse
    FROM scored GROUP BY n_fitted)"""


HISTORY_WINDOW_SWEEP = f"WITH {HISTORY_CTE}, {EVENTS_CTE} {' UNION ALL '.join(map(_history_window_sql, (1, 2, 4, 8, 16)))}"

LATEST_RATING_SWEEP = f"""
WITH {HISTORY_CTE}, {GRID_CTE},
marked AS MATERIALIZED (
    SELECT *, count(DISTINCT item_id) OVER (PARTITION BY user_id) > 1 AND item_id = first_value(item_id) OVER (
                  PARTITION BY user_id ORDER BY rated_at DESC NULLS LAST, item_id DESC) AS held
    FROM history),
{sweep_cte("errors", "(SELECT * FROM marked WHERE NOT held)", "(SELECT * FROM marked WHERE held)")}
SELECT lam, rmse, {is_best("rmse")} AS is_best FROM errors"""

RECENCY_WEIGHTED_EFFECTS = f"""
WITH {HISTORY_CTE}, {EVENTS_CTE}, half_lives AS (SELECT unnest([0, 1, 2, 4, 8, 16]) AS h),
weighted AS (
    SELECT *, if(h = 0, 1, pow(0.5, greatest(epoch(TIMESTAMP '2024-01-01') - epoch(rated_at), 0) / 31557600 / h)) AS w
    FROM history, half_lives WHERE rated_at IS NOT NULL),
means AS (SELECT h, sum(w * rating) / sum(w) AS mu FROM weighted GROUP BY h),
items AS (SELECT h, item_id, mu, sum(w * (rating - mu)) / (sum(w) + 3) AS b_i
          FROM weighted JOIN means USING (h) GROUP BY ALL),
users AS (SELECT h, user_id, sum(w * (rating - mu - b_i)) / (sum(w) + 3) AS b_u
          FROM weighted JOIN items USING (h, item_id) GROUP BY ALL),
curve AS (
    SELECT h AS half_life_years, count(rating) AS n_scored, {rmse("mu + b_i + b_u")} AS rmse
    FROM half_lives LEFT JOIN (FROM feed JOIN items USING (item_id) JOIN users USING (h, user_id)) USING (h) GROUP BY h)
SELECT *, {is_best("rmse", "half_life_years")} AS is_best FROM curve"""
