"""Reference SQL for the jobs in ``corrections`` that have exact results."""

from starcast.plans.shared_sql import (
    EVENTS_CTE,
    HISTORY_CTE,
    model,
    nested_split,
    scored,
)

# Isotonic regression by the max-min formula: fit(i) = max over a <= i of (min over b >= a of the mean of points a..b).
CALIBRATE_AND_SCORE = f"""
WITH {HISTORY_CTE}, {nested_split()}, {model("train")}, {scored("labelled")},
predicted AS MATERIALIZED (SELECT rating_id, rating, split, round(fallback_pred, 9) AS pred FROM scored),
points AS MATERIALIZED (
    SELECT *, sum(n) OVER (ORDER BY pred)::BIGINT AS n_so_far, sum(total) OVER (ORDER BY pred) AS total_so_far
    FROM (SELECT pred, count(*) AS n, sum(rating) AS total FROM predicted WHERE split = 'test' GROUP BY pred)),
least_means AS (
    SELECT a.pred, min((b.total_so_far - a.total_so_far + a.total) / (b.n_so_far - a.n_so_far + a.n)) AS mean
    FROM points a JOIN points b ON a.pred <= b.pred GROUP BY a.pred),
curve AS (SELECT pred AS x, max(mean) OVER (ORDER BY pred) AS y FROM least_means)
SELECT rating_id, rating, pred,
       coalesce(below.y + (above.y - below.y) * (pred - below.x) / (above.x - below.x), below.y, above.y, pred)
           AS calibrated
FROM predicted ASOF LEFT JOIN curve AS below ON pred >= below.x ASOF LEFT JOIN curve AS above ON pred < above.x
WHERE split = 'validation'"""

PREDICTION_INTERVALS = f"""
WITH {HISTORY_CTE}, {EVENTS_CTE}, {nested_split()}, {model("train")},
asked AS (
    SELECT event_id, user_id, item_id, rating FROM feed
    UNION ALL SELECT NULL, user_id, item_id, rating FROM labelled WHERE split IN ('test', 'dropped')),
{scored("asked")},
classed AS MATERIALIZED (
    SELECT event_id, coalesce(pow(10, length(n_i::VARCHAR) - 1), 0)::BIGINT AS item_band,
           coalesce(pow(10, length(n_u::VARCHAR) - 1), 0)::BIGINT AS user_band, rating, fallback_pred AS pred
    FROM scored),
radii AS (
    SELECT item_band, user_band, list_sort(list(abs(rating - pred)))[(9 * (count(*) + 1) + 9) // 10] AS radius
    FROM classed WHERE event_id IS NULL GROUP BY item_band, user_band)
SELECT classed.*, pred - coalesce(radius, 'inf'::DOUBLE) AS low, pred + coalesce(radius, 'inf'::DOUBLE) AS high,
       rating BETWEEN low - 5e-10 AND high + 5e-10 AS covered
FROM classed LEFT JOIN radii USING (item_band, user_band) WHERE event_id IS NOT NULL"""
