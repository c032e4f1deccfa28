"""Reference SQL for the jobs in ``upserts``."""

from starcast.plans.shared_sql import EVENTS_CTE, HISTORY_CTE, PARSED_MOVIES_CTE

MERGE_RATING_FEED = f"""
WITH {HISTORY_CTE}, {EVENTS_CTE}
SELECT user_id, item_id, rating, rated_at, event_id,
       CASE WHEN event_id IS NULL THEN 'kept'
            WHEN bool_or(event_id IS NULL) OVER (PARTITION BY user_id, item_id) THEN 'updated'
            ELSE 'inserted' END AS outcome
FROM (SELECT * FROM history UNION ALL BY NAME SELECT * FROM feed)
QUALIFY row_number() OVER (
    PARTITION BY user_id, item_id ORDER BY rated_at DESC NULLS LAST, event_id DESC NULLS LAST, rating DESC) = 1"""

MERGE_MOVIE_CATALOG = f"""
WITH {PARSED_MOVIES_CTE},
listed AS (SELECT * FROM movies WHERE item_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY title NULLS LAST, genres NULLS LAST) = 1),
sent AS (SELECT * FROM parsed_movies WHERE item_id IS NOT NULL AND title <> ''
         QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY file_name DESC, line_no DESC) = 1)
SELECT item_id, coalesce(sent.title, listed.title) AS title, coalesce(sent.genres, listed.genres) AS genres,
       CASE WHEN listed.item_id IS NULL THEN 'inserted'
            WHEN sent.item_id IS NULL OR (sent.title = listed.title AND sent.genres = listed.genres) THEN 'kept'
            ELSE 'updated' END AS outcome
FROM listed FULL JOIN sent USING (item_id)"""
