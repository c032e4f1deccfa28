"""Reference SQL for the jobs in ``movies`` that have exact results."""

from starcast.plans.shared_sql import HISTORY_CTE, TITLES_CTE, model

TITLE_MATCHES_CTES = rf"""{TITLES_CTE},
listed AS (
    SELECT *, list_distinct(regexp_extract_all(lower(nfc_normalize(title)), '[\pL\pM\pN]+')) AS words
    FROM titles WHERE item_id IS NOT NULL),
uses AS MATERIALIZED (SELECT item_id, len(words) AS size, unnest(words) AS word FROM listed),
matches AS (
    SELECT a.item_id, b.item_id AS match_id, count(*) / (a.size + b.size - count(*)) AS similarity
    FROM uses a JOIN uses b ON a.word = b.word AND a.item_id <> b.item_id
    GROUP BY a.item_id, b.item_id, a.size, b.size HAVING 5 * count(*) >= 3 * (a.size + b.size - count(*)))"""

DUPLICATE_TITLES = f"""
WITH {TITLE_MATCHES_CTES}
SELECT item_id, title, count(match_id) AS n_matches, first(match_id ORDER BY similarity DESC, match_id) AS match_id,
       max(similarity) AS similarity
FROM listed LEFT JOIN matches USING (item_id) GROUP BY item_id, title"""

POOL_DUPLICATE_MOVIES = f"""
WITH RECURSIVE {TITLE_MATCHES_CTES}, {HISTORY_CTE}, {model()},
links AS MATERIALIZED (SELECT item_id AS other, match_id FROM matches WHERE similarity >= 0.8),
reached(item_id, other) AS (
    SELECT item_id, item_id FROM (SELECT item_id FROM listed UNION SELECT item_id FROM item_fx)
    UNION SELECT item_id, match_id FROM reached JOIN links USING (other)),
named AS (SELECT item_id, min(other) AS canonical_id FROM reached GROUP BY item_id)
SELECT item_id, coalesce(n_i, 0) AS n_i, coalesce(b_i, 0) AS b_i, canonical_id, count(*) OVER same AS n_ids,
       coalesce(sum(n_i) OVER same, 0)::BIGINT AS pooled_n,
       coalesce(sum(s) OVER same / (sum(n_i) OVER same + 3), 0) AS pooled_b_i
FROM named LEFT JOIN item_fx USING (item_id) WINDOW same AS (PARTITION BY canonical_id)"""

CO_LIKED_MOVIE_RULES = f"""
WITH RECURSIVE {HISTORY_CTE},
likes AS MATERIALIZED (SELECT DISTINCT user_id, item_id FROM history WHERE rating >= 4),
audience AS MATERIALIZED (SELECT count(DISTINCT user_id) AS everyone FROM likes),
fans(user_id, item_ids) AS (
    SELECT DISTINCT user_id, []::BIGINT[] FROM likes
    UNION ALL
    SELECT user_id, list_append(item_ids, item_id) FROM fans JOIN likes USING (user_id), audience
    WHERE len(item_ids) = 0 OR item_id > item_ids[-1]
    QUALIFY count(*) OVER (PARTITION BY item_ids, item_id) >= greatest(15, everyone / 2000)),
sets AS MATERIALIZED (SELECT item_ids, count(*) AS n FROM fans GROUP BY item_ids),
members AS (SELECT *, unnest(item_ids) AS item_id FROM sets WHERE len(item_ids) > 1)
SELECT array_to_string(rest.item_ids, ',') AS antecedent, item_id, members.n AS n_users,
       members.n / everyone AS support, members.n / rest.n AS confidence, confidence / (single.n / everyone) AS lift
FROM members
JOIN sets AS rest ON rest.item_ids = list_filter(members.item_ids, lambda other: other <> item_id)
JOIN sets AS single ON single.item_ids = [item_id], audience
WHERE 2 * members.n >= rest.n"""

RULE_RECOMMENDATIONS = f"""
WITH {HISTORY_CTE}, rules AS MATERIALIZED ({CO_LIKED_MOVIE_RULES}),
baskets AS (
    SELECT user_id, list(item_id) FILTER (rating >= 4) AS liked, list(item_id) AS rated FROM history GROUP BY user_id),
offers AS (
    SELECT user_id, item_id, confidence, lift, count(*) OVER pair AS n_rules, antecedent AS because
    FROM baskets JOIN rules
        ON list_has_all(liked, string_split(antecedent, ',')::BIGINT[]) AND NOT list_contains(rated, item_id)
    WINDOW pair AS (PARTITION BY user_id, item_id)
    QUALIFY row_number() OVER (pair ORDER BY confidence DESC, n_users DESC, antecedent) = 1)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY confidence DESC, item_id)::INT AS rank,
       * EXCLUDE (user_id)
FROM offers QUALIFY rank <= 10"""
