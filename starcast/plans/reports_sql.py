"""Reference SQL for the jobs in ``reports``."""

from starcast.plans.shared_sql import (
    GENRES_CTE,
    HISTORY_CTE,
    TITLES_CTE,
    histogram_sql,
    model,
)

RATING_SUMMARY = f"""
WITH {HISTORY_CTE}
SELECT count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
       count(DISTINCT (user_id, item_id)) AS n_pairs, n_pairs / nullif(n_users * n_items, 0) AS density,
       avg(rating) AS mu, stddev_pop(rating) AS rmse
FROM history"""

RATING_QUALITY_AUDIT = """
SELECT 'null_user' AS fault, count(*) AS n FROM ratings WHERE user_id IS NULL
UNION ALL SELECT 'null_item', count(*) FROM ratings WHERE item_id IS NULL
UNION ALL SELECT 'null_time', count(*) FROM ratings WHERE rated_at IS NULL
UNION ALL SELECT 'no_rating', count(*) FROM ratings WHERE rating IS NULL OR NOT isfinite(rating)
UNION ALL SELECT 'off_scale', count(*) FROM ratings
          WHERE isfinite(rating) AND NOT (rating BETWEEN 0.5 AND 5 AND rating * 2 = floor(rating * 2))
UNION ALL SELECT 'unlisted_item', count(item_id) FROM ratings ANTI JOIN movies USING (item_id)
UNION ALL SELECT 'repeated_row', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ratings)) FROM ratings
UNION ALL SELECT 'repeated_pair', count(*) - count(DISTINCT (user_id, item_id)) FROM ratings
          WHERE user_id IS NOT NULL AND item_id IS NOT NULL
UNION ALL SELECT 'movie_null_id', count(*) FROM movies WHERE item_id IS NULL
UNION ALL SELECT 'movie_repeated_id', count(item_id) - count(DISTINCT item_id) FROM movies
UNION ALL SELECT 'movie_no_title', count(*) FROM movies WHERE coalesce(trim(title, ' '), '') = ''"""

SUPPORT_DISTRIBUTION = f"""
WITH {HISTORY_CTE},
supports AS (SELECT 'item' AS side, count(*) AS n, avg(rating) AS mean FROM history GROUP BY item_id UNION ALL
             SELECT 'user', count(*), avg(rating) FROM history GROUP BY user_id)
SELECT side, 1::BIGINT << (length(bin(n)) - 1) AS band, count(*) AS n_keys, sum(n)::BIGINT AS n_ratings,
       sum(sum(n)) OVER (PARTITION BY side ORDER BY band) / (SELECT count(*) FROM history) AS cumulative_share,
       avg(mean) AS mean_of_means, stddev_pop(mean) AS sd_of_means
FROM supports GROUP BY side, band"""

FILTER_ACTIVE_USERS = f"""
WITH {HISTORY_CTE}
SELECT user_id, count(*) AS n_u, avg(rating) AS mean_rating FROM history GROUP BY user_id HAVING n_u >= 100"""

ITEM_EFFECT_HISTOGRAM = histogram_sql(
    f"WITH {HISTORY_CTE}, {model(lam=0)} SELECT b_i AS x FROM item_fx", 10
)

USER_MEAN_HISTOGRAM = histogram_sql(
    f"WITH {HISTORY_CTE} SELECT avg(rating) AS x FROM history GROUP BY user_id", 30, 100
)

SHRINKAGE_TABLE = f"""
WITH {HISTORY_CTE}, {model()}
SELECT item_id, s / n_i AS original, b_i AS regularized, n_i AS n, sqrt(n_i) AS size FROM item_fx"""

TOP_ITEMS = f"""
WITH {HISTORY_CTE}, {model()}, {TITLES_CTE}
SELECT row_number() OVER (ORDER BY round(b_i, 9) DESC, item_id)::INT AS rank, item_id, title, b_i, n_i AS n
FROM item_fx LEFT JOIN titles USING (item_id) QUALIFY rank <= 10"""

TOP_ITEMS_PER_GENRE = f"""
WITH {HISTORY_CTE}, {model()}, {TITLES_CTE}, {GENRES_CTE}
SELECT genre, row_number() OVER (PARTITION BY genre ORDER BY round(b_i, 9) DESC, item_id)::INT AS rank,
       item_id, title, b_i, n_i AS n
FROM item_fx JOIN item_genres USING (item_id) LEFT JOIN titles USING (item_id) QUALIFY rank <= 10"""

SORT_BY_EFFECT = f"""
WITH {HISTORY_CTE}, {model()}
SELECT item_id, n_i AS n, b_i, row_number() OVER (ORDER BY round(b_i, 9) DESC, item_id) AS rank,
       row_number() OVER (ORDER BY round(mean, 9) DESC, item_id) AS raw_rank
FROM item_fx JOIN (SELECT item_id, avg(rating) AS mean FROM history GROUP BY item_id) USING (item_id)"""
