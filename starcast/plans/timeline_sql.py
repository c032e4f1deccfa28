"""Reference SQL for the jobs in ``timeline``."""

from starcast.plans.shared_sql import EVENTS_CTE, HISTORY_CTE, identified, model, scored

EARLIER_ROWS_WINDOW = (
    "ORDER BY rated_at GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
)

POINT_IN_TIME_EFFECTS = f"""
WITH {HISTORY_CTE}, {identified()},
by_item AS (
    SELECT *, avg(rating) OVER ({EARLIER_ROWS_WINDOW}) AS mu, count(*) OVER item AS n_i, sum(rating) OVER item AS total
    FROM identified WHERE rated_at IS NOT NULL WINDOW item AS (PARTITION BY item_id {EARLIER_ROWS_WINDOW})),
by_user AS (
    SELECT *, count(*) OVER past AS n_u, sum(rating - mu - b_i) OVER past AS surplus
    FROM (SELECT *, coalesce((total - n_i * mu) / (n_i + 3), 0) AS b_i FROM by_item)
    WINDOW past AS (PARTITION BY user_id {EARLIER_ROWS_WINDOW}))
SELECT rating_id, user_id, item_id, rating, rated_at, mu, n_i, b_i, n_u, coalesce(surplus, 0) / (n_u + 3) AS b_u,
       mu + b_i + b_u AS pred
FROM by_user
UNION ALL SELECT *, NULL, 0, 0, 0, 0, NULL FROM identified WHERE rated_at IS NULL"""

REPLAY_SCORE_REQUESTS = f"""
WITH {HISTORY_CTE}, {EVENTS_CTE},
moments AS (
    SELECT NULL::BIGINT AS request_id, * FROM history WHERE rated_at IS NOT NULL
    UNION ALL SELECT NULL, user_id, item_id, rating, received_at FROM feed
    UNION ALL SELECT request_id, user_id, item_id, NULL, requested_at FROM score_requests),
by_item AS (
    SELECT *, avg(rating) OVER ({EARLIER_ROWS_WINDOW}) AS mu, count(rating) OVER item AS n_i, sum(rating) OVER item AS total
    FROM moments WINDOW item AS (PARTITION BY item_id {EARLIER_ROWS_WINDOW})),
by_user AS (
    SELECT *, count(rating) OVER past AS n_u, sum(rating - mu - b_i) OVER past AS surplus
    FROM (SELECT *, coalesce((total - n_i * mu) / (n_i + 3), 0) AS b_i FROM by_item)
    WINDOW past AS (PARTITION BY user_id {EARLIER_ROWS_WINDOW}))
SELECT request_id, user_id, item_id, rated_at AS requested_at, mu, n_i, b_i, n_u,
       coalesce(surplus, 0) / (n_u + 3) AS b_u, mu + b_i + b_u AS pred
FROM by_user WHERE request_id IS NOT NULL"""

RATING_SESSIONS = f"""
WITH {HISTORY_CTE}, {model()}, {scored("history")},
moments AS (SELECT DISTINCT user_id, rated_at FROM history WHERE rated_at IS NOT NULL),
starts AS (
    SELECT user_id, rated_at, row_number() OVER (PARTITION BY user_id ORDER BY rated_at)::INT AS session_no
    FROM moments AS this WHERE NOT EXISTS (
        SELECT 1 FROM moments
        WHERE user_id = this.user_id AND rated_at < this.rated_at AND rated_at >= this.rated_at - INTERVAL 30 MINUTE))
SELECT user_id, session_no, min(scored.rated_at) AS started_at, max(scored.rated_at) AS ended_at,
       count(*) AS n_ratings, count(DISTINCT item_id) AS n_items, avg(rating) AS mean_rating,
       avg(rating - pred) AS mean_residual
FROM (SELECT * FROM scored WHERE rated_at IS NOT NULL) AS scored ASOF JOIN starts USING (user_id, rated_at)
GROUP BY user_id, session_no"""
