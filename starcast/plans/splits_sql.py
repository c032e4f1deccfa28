"""Reference SQL for the jobs in ``splits``."""

from starcast.plans.shared_sql import (
    HISTORY_CTE,
    strata_cte,
    holdout_cte,
    identified,
    nested_split,
)

QUANTILE_STRATA = f"""
WITH {HISTORY_CTE}, {strata_cte("bands", "history")}
SELECT rating, stratum, breaks[stratum] AS lower, coalesce(breaks[stratum + 1], breaks[stratum]) AS upper, count(*) AS n
FROM bands GROUP BY ALL"""

STRATIFIED_SPLIT = f"""
WITH {HISTORY_CTE}, {identified()}, {holdout_cte("drawn", "identified", 10, 1)}
SELECT rating_id, user_id, item_id, rating, rated_at, stratum, held AS is_holdout FROM drawn"""

HOLDOUT_RETURN_COLD = f"""
WITH {HISTORY_CTE}, {identified()}, {holdout_cte("drawn", "identified", 10, 1)}
SELECT rating_id, user_id, item_id, rating, rated_at,
       if(held AND known, 'validation', 'dev') AS split, held AND NOT known AS returned
FROM drawn"""

HOLDOUT_DROP_COLD = f"""
WITH {HISTORY_CTE}, {identified()}, {holdout_cte("drawn", "identified", 20, 2)}
SELECT rating_id, user_id, item_id, rating, rated_at,
       CASE WHEN NOT held THEN 'train' WHEN known THEN 'test' ELSE 'dropped' END AS split
FROM drawn"""

NESTED_SPLIT = f"WITH {HISTORY_CTE}, {nested_split()} SELECT * FROM labelled"

SPLIT_SUMMARY = f"""
WITH {HISTORY_CTE}, {nested_split()},
trained AS (SELECT DISTINCT user_id, item_id, true AS in_train FROM train)
SELECT split, count(*) AS n, count(*) / (SELECT count(*) FROM labelled) AS share,
       count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items, avg(rating) AS mean_rating,
       count(*) FILTER (user_id NOT IN (SELECT user_id FROM train)
                        OR item_id NOT IN (SELECT item_id FROM train)) AS n_cold,
       count(in_train) AS n_pair_in_train
FROM labelled LEFT JOIN trained USING (user_id, item_id) GROUP BY split"""
