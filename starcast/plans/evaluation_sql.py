"""Reference SQL for the jobs in ``evaluation``."""

from starcast.plans.shared_sql import (
    EVENTS_CTE,
    HISTORY_CTE,
    TITLES_CTE,
    model,
    rmse,
    scored,
)

SCORED_FEED_CTES = f"{HISTORY_CTE}, {EVENTS_CTE}, {model()}, {scored('feed')}"

RANKINGS_CTES = """models AS (SELECT unnest(['plain', 'shrunk', 'most_rated']) AS model),
    rankings AS (SELECT model, item_id,
                        round(CASE model WHEN 'plain' THEN s / n_i WHEN 'shrunk' THEN b_i ELSE n_i END, 9) AS score
                 FROM item_fx, models)"""

RMSE_NEW_RATINGS = f"""
WITH {SCORED_FEED_CTES},
guesses AS (SELECT model, rating, CASE model WHEN 'mean' THEN mu WHEN 'item' THEN mu + b_i ELSE pred END AS guess
            FROM (SELECT unnest(['mean', 'item', 'item_user']) AS model) LEFT JOIN scored ON true)
SELECT model, count(guess) AS n_scored, count(rating) - count(guess) AS n_missing,
       if(n_missing = 0, {rmse("guess")}, NULL) AS rmse, {rmse("guess")} AS rmse_scored
FROM guesses GROUP BY model"""

ERROR_BY_SUPPORT = f"""
WITH {SCORED_FEED_CTES}, {model(lam=0, prefix="plain_")}, {scored("feed", "plain_")}
SELECT coalesce(pow(10, length(n_i::VARCHAR) - 1), 0)::BIGINT AS item_band,
       coalesce(pow(10, length(n_u::VARCHAR) - 1), 0)::BIGINT AS user_band,
       count(*) AS n, {rmse("plain_pred")} AS rmse_plain, {rmse("fallback_pred")} AS rmse_shrunk
FROM scored JOIN (SELECT event_id, fallback_pred AS plain_pred FROM plain_scored) USING (event_id) GROUP BY ALL"""

LARGEST_ERRORS = f"""
WITH {SCORED_FEED_CTES}, {TITLES_CTE}
SELECT row_number() OVER (ORDER BY round(abs(rating - pred), 9) DESC, event_id)::INT AS rank,
       event_id, user_id, item_id, title, rating, pred, rating - pred AS error, n_i, n_u
FROM scored LEFT JOIN titles USING (item_id) WHERE pred IS NOT NULL QUALIFY rank <= 100"""

PREDICTION_CALIBRATION = f"""
WITH {SCORED_FEED_CTES}
SELECT floor(round(pred, 9) * 2) / 2 AS bucket, count(*) AS n, avg(pred) AS mean_pred, avg(rating) AS mean_rating,
       {rmse("pred")} AS rmse, {rmse("least(5, greatest(0.5, pred))")} AS rmse_clipped
FROM scored WHERE pred IS NOT NULL GROUP BY ALL"""

ITEM_EFFECT_DRIFT = f"""
WITH {SCORED_FEED_CTES}, {TITLES_CTE}, noise AS (SELECT nullif({rmse("pred")}, 0) AS deviation FROM scored),
items AS (SELECT item_id, n_i, count(*) AS n_new, avg(rating - pred) AS mean_error
          FROM scored WHERE pred IS NOT NULL GROUP BY ALL)
SELECT item_id, title, n_i, n_new, mean_error,
       coalesce(mean_error / deviation / sqrt(1 / n_new + 1 / (n_i + 3)), 0) AS z_score, abs(z_score) >= 3 AS drifting
FROM items LEFT JOIN titles USING (item_id), noise"""


def _stage_sql(number: int, key: str) -> str:
    """Build a CTE that subtracts each key's regularized mean residual, fitted on history rows, from all residuals."""
    effect = "sum(residual) FILTER (past) OVER same_key / (count(*) FILTER (past) OVER same_key + 3)"
    return f"""stage_{number} AS (
        SELECT * REPLACE (residual - if({key} IS NULL, 0, coalesce({effect}, 0)) AS residual)
        FROM stage_{number - 1} WINDOW same_key AS (PARTITION BY {key}))"""


def _stage_error_sql(number: int) -> str:
    return f"""SELECT {number} AS stage, count(*) AS n_scored, sqrt(avg(residual * residual)) AS rmse
               FROM stage_{number} WHERE NOT past"""


EXTENDED_EFFECTS_COMPARISON = f"""
WITH {HISTORY_CTE}, {EVENTS_CTE},
facts AS (SELECT item_id, min(genres) AS genres,
                 min(try_cast(regexp_extract(rtrim(title, ' '), '[(]([0-9]{{4}})[)]$', 1) AS INT)) AS release_year
          FROM movies GROUP BY item_id),
stage_1 AS (
    SELECT *, rating - (SELECT avg(rating) FROM history) AS residual
    FROM (SELECT true AS past, * FROM history UNION ALL SELECT false, user_id, item_id, rating, rated_at FROM feed)
    LEFT JOIN facts USING (item_id)),
{_stage_sql(2, "item_id")}, {_stage_sql(3, "user_id")}, {_stage_sql(4, "genres")}, {_stage_sql(5, "release_year")},
{_stage_sql(6, "month(rated_at)")}
{" UNION ALL ".join(map(_stage_error_sql, range(1, 7)))}"""

RANKING_QUALITY = f"""
WITH {HISTORY_CTE}, {EVENTS_CTE}, {model()}, {RANKINGS_CTES},
gains AS (SELECT user_id, item_id, greatest(avg(rating), 0) AS gain FROM feed GROUP BY ALL),
placed AS (SELECT *, row_number() OVER (PARTITION BY model, user_id ORDER BY score DESC, item_id) AS place,
                  row_number() OVER (PARTITION BY model, user_id ORDER BY gain DESC) AS ideal
           FROM gains JOIN rankings USING (item_id)),
users AS (SELECT model, sum(gain / log2(place + 1)) FILTER (place <= 10)
                        / sum(gain / log2(ideal + 1)) FILTER (ideal <= 10) AS quality
          FROM placed GROUP BY model, user_id HAVING count(*) >= 2 AND max(gain) > 0)
SELECT model, count(quality) AS n_users, avg(quality) AS ndcg FROM models LEFT JOIN users USING (model) GROUP BY ALL"""

TOP_TEN_HIT_RATE = f"""
WITH {HISTORY_CTE}, {EVENTS_CTE}, {model()}, {RANKINGS_CTES},
likes AS (SELECT DISTINCT user_id, item_id, true AS hit FROM feed ANTI JOIN history USING (user_id, item_id)
          WHERE rating >= 4 AND user_id IN (SELECT user_id FROM history)),
users AS (SELECT DISTINCT user_id FROM likes),
lists AS (SELECT * FROM (SELECT * FROM users, rankings) ANTI JOIN history USING (user_id, item_id)
          QUALIFY row_number() OVER (PARTITION BY model, user_id ORDER BY score DESC, item_id) <= 10)
SELECT model, (SELECT count(*) FROM users) AS n_users, (SELECT count(*) FROM likes) AS n_likes, count(hit) AS n_hits,
       count(DISTINCT item_id) AS n_items_listed,
       count(DISTINCT user_id) FILTER (hit) / (SELECT nullif(count(*), 0) FROM users) AS hit_rate
FROM models LEFT JOIN lists USING (model) LEFT JOIN likes USING (user_id, item_id) GROUP BY model"""
