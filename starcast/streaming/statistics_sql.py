"""Batch SQL equivalents of the streaming jobs in ``statistics``, evaluated over the full input."""

from starcast.plans.shared_sql import EVENTS_CTE, HISTORY_CTE, TITLES_CTE

STREAM_ITEM_EFFECTS = f"""
WITH {HISTORY_CTE}, {EVENTS_CTE}, together AS (SELECT * FROM history UNION ALL BY NAME SELECT * FROM feed)
SELECT item_id, count(*) AS n_i, count(event_id) AS n_new,
       sum(rating - (SELECT avg(rating) FROM together)) / (count(*) + 3) AS b_i
FROM together GROUP BY item_id"""

STREAM_LATEST_RATINGS = f"""
WITH {EVENTS_CTE},
aged AS (SELECT *, row_number() OVER (
             PARTITION BY user_id, item_id ORDER BY rated_at DESC NULLS LAST, event_id DESC) AS age FROM feed)
SELECT item_id, count(*) FILTER (age = 1) AS n_users, count(*) FILTER (age > 1) AS n_replaced,
       avg(rating) FILTER (age = 1) AS mean_rating
FROM aged GROUP BY item_id"""

STREAM_WEEKLY_TOP_ITEMS = f"""
WITH {EVENTS_CTE}, {TITLES_CTE},
timely AS (SELECT *, date_trunc('week', rated_at)::DATE AS week_start FROM feed
           WHERE abs(epoch_us(rated_at) - epoch_us(received_at)) <= 7 * 86400000000),
centred AS (SELECT *, rating - avg(rating) OVER (PARTITION BY week_start) AS surplus FROM timely),
effects AS (SELECT week_start, item_id, count(*) AS n, sum(surplus) / (count(*) + 3) AS b_i FROM centred GROUP BY ALL)
SELECT week_start, row_number() OVER (PARTITION BY week_start ORDER BY round(b_i, 9) DESC, item_id)::INT AS rank,
       item_id, title, n, b_i
FROM effects LEFT JOIN titles USING (item_id) QUALIFY rank <= 10"""

STREAM_USERS_TURNING_ACTIVE = f"""
WITH {HISTORY_CTE}, {EVENTS_CTE}
SELECT user_id, coalesce(n, 0) AS n_before, event_id, received_at
FROM feed LEFT JOIN (SELECT user_id, count(*) AS n FROM history GROUP BY user_id) USING (user_id)
QUALIFY n_before + row_number() OVER (PARTITION BY user_id ORDER BY received_at, event_id) = 100"""
