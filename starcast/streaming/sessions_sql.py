"""Batch SQL equivalent of the streaming job in ``sessions``, evaluated over the full input."""

from starcast.plans.shared_sql import EVENTS_CTE

STREAM_RATING_SESSIONS = f"""
WITH {EVENTS_CTE},
paused AS (
    SELECT *, rated_at > lag(rated_at) OVER (PARTITION BY user_id ORDER BY rated_at) + INTERVAL 30 MINUTE AS opens
    FROM feed WHERE rated_at IS NOT NULL),
numbered AS (
    SELECT *, (1 + count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY rated_at))::INT AS session_no
    FROM paused)
SELECT user_id, session_no, min(rated_at) AS started_at, max(rated_at) AS ended_at, count(*) AS n_ratings,
       avg(rating) AS mean_rating
FROM numbered GROUP BY user_id, session_no"""
