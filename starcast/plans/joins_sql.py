"""Reference SQL for the jobs in ``joins``."""

from starcast.plans.shared_sql import EVENTS_CTE, HISTORY_CTE, TITLES_CTE

JOIN_ITEM_METADATA = (
    "SELECT ratings.*, title, genres FROM ratings LEFT JOIN movies USING (item_id)"
)

DISTINCT_TITLES = """
SELECT DISTINCT item_id, title FROM ratings LEFT JOIN movies USING (item_id) WHERE item_id IS NOT NULL"""

SEMI_JOIN_KNOWN = f"""
WITH {HISTORY_CTE}, {EVENTS_CTE}
SELECT event_id, user_id, item_id, rating, rated_at FROM feed
WHERE user_id IN (SELECT user_id FROM history) AND item_id IN (SELECT item_id FROM history)"""

ANTI_JOIN_REMOVED = f"""
WITH {HISTORY_CTE}, {EVENTS_CTE}, {TITLES_CTE}
SELECT * FROM (
    SELECT event_id, user_id, item_id, rating, rated_at, title,
           user_id NOT IN (SELECT user_id FROM history) AS new_user,
           item_id NOT IN (SELECT item_id FROM history) AS new_item
    FROM feed LEFT JOIN titles USING (item_id))
WHERE new_user OR new_item"""
