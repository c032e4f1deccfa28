"""Reference SQL for the jobs in ``recommendations``."""

from starcast.plans.shared_sql import EVENTS_CTE, HISTORY_CTE, TITLES_CTE, model, scored

RECOMMEND_TOP_TEN = f"""
WITH {HISTORY_CTE}, {model()}, {TITLES_CTE},
lists AS (
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY round(b_i, 9) DESC, item_id) AS place,
           item_id, mu + b_i + b_u AS pred
    FROM (SELECT * FROM user_fx, item_fx, overall) ANTI JOIN history USING (user_id, item_id) QUALIFY place <= 10)
SELECT user_id, place::INT AS rank, item_id, title, pred FROM lists LEFT JOIN titles USING (item_id)"""

NEIGHBOURS_CTES = f"""{HISTORY_CTE}, {model()},
    residuals AS MATERIALIZED (
        SELECT user_id, item_id, avg(rating - mu - b_i - b_u) AS r
        FROM history JOIN item_fx USING (item_id) JOIN user_fx USING (user_id), overall GROUP BY ALL),
    item_pairs AS (
        SELECT x.item_id, y.item_id AS neighbour_id, count(*) AS n_common,
               sum(x.r * y.r) / sqrt(sum(x.r * x.r) * sum(y.r * y.r)) AS similarity
        FROM residuals x JOIN residuals y ON x.user_id = y.user_id AND x.item_id <> y.item_id GROUP BY ALL
        HAVING n_common >= 5 AND sum(x.r * x.r) > 1e-12 AND sum(y.r * y.r) > 1e-12 AND round(similarity, 9) > 0),
    neighbours AS (
        SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY round(similarity, 9) DESC, neighbour_id)::INT AS rank
        FROM item_pairs QUALIFY rank <= 20)"""

SIMILAR_ITEMS = f"WITH {NEIGHBOURS_CTES} SELECT item_id, rank, neighbour_id, n_common, similarity FROM neighbours"

NEIGHBOUR_PREDICTIONS = f"""
WITH {NEIGHBOURS_CTES}, {EVENTS_CTE}, {scored("feed")},
shifts AS (
    SELECT event_id, count(*) AS used, sum(similarity * r) / (1 + sum(similarity)) AS shift
    FROM feed JOIN neighbours USING (item_id)
    JOIN residuals ON residuals.user_id = feed.user_id AND residuals.item_id = neighbour_id GROUP BY event_id)
SELECT event_id, rating, fallback_pred AS base_pred, coalesce(used, 0)::INT AS n_neighbours,
       fallback_pred + coalesce(shift, 0) AS pred
FROM scored LEFT JOIN shifts USING (event_id)"""

EXPLAINED_RECOMMENDATIONS = f"""
WITH {NEIGHBOURS_CTES},
offers AS (SELECT user_id, neighbour_id AS item_id, item_id AS source, similarity, similarity * r AS support
           FROM residuals JOIN neighbours USING (item_id)),
candidates AS (
    SELECT user_id, item_id, sum(support) / (1 + sum(similarity)) AS shift, count(*) AS n_sources,
           first(source ORDER BY round(support, 9) DESC, source) AS because_item_id
    FROM offers ANTI JOIN residuals USING (user_id, item_id) GROUP BY ALL HAVING round(max(support), 9) > 0)
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY round(mu + b_i + b_u + shift, 9) DESC, item_id)::INT AS rank,
       item_id, mu + b_i + b_u + shift AS pred, n_sources, because_item_id
FROM candidates JOIN item_fx USING (item_id) JOIN user_fx USING (user_id), overall QUALIFY rank <= 10"""
