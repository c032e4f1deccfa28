"""Reference SQL for the jobs in ``tastes`` that have exact results."""

from starcast.plans.shared_sql import GENRES_CTE, HISTORY_CTE, model, scored

USER_GENRE_AFFINITY = f"""
WITH {HISTORY_CTE}, {model()}, {scored("history")}, {GENRES_CTE}
SELECT user_id, genre, count(*) AS n, sum(rating - pred) / (count(*) + 3) AS affinity
FROM scored JOIN item_genres USING (item_id) GROUP BY ALL"""
