"""Batch SQL equivalents of the streaming jobs in ``monitoring``, evaluated over the full input."""

from starcast.plans.evaluation_sql import SCORED_FEED_CTES
from starcast.plans.shared_sql import EVENTS_CTE, rmse

STREAM_SCORE_RATINGS = f"""
WITH {SCORED_FEED_CTES} SELECT event_id, user_id, item_id, rating, pred, rating - pred AS error FROM scored"""

STREAM_DAILY_RMSE = f"""
WITH {SCORED_FEED_CTES}
SELECT received_at::DATE AS received_on, count(pred) AS n_scored, count(*) - count(pred) AS n_missing,
       avg(rating - pred) AS mean_error, {rmse("pred")} AS rmse
FROM scored GROUP BY ALL"""

STREAM_REQUEST_OUTCOMES = f"""
WITH {EVENTS_CTE}
SELECT request_id, event_id, user_id, item_id, rating, epoch_us(received_at) - epoch_us(requested_at) AS delay_micros
FROM score_requests JOIN feed USING (user_id, item_id) WHERE delay_micros BETWEEN 0 AND 86400000000"""
