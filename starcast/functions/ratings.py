"""Column expressions for ratings, scores and error metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    conv,
    expr,
    length,
    lit,
    rint,
    sqrt,
    when,
    xxhash64,
)

RATING_COLUMNS = ("user_id", "item_id", "rating", "rated_at")
USER_ITEM_KEY = ("user_id", "item_id")

# Rating scale: 0.5 to 5 stars in half-star steps.
STAR_VALUES = tuple(half_stars / 2 for half_stars in range(1, 11))

# Scores are rounded to this many decimals before comparison, so floating-point summation order does not affect ranking.
SCORE_DECIMALS = 9

# Spark orders NaN above infinity, so one comparison excludes both.
_HAS_RATING = "rating IS NOT NULL AND abs(rating) < double('Infinity')"


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def has_rating() -> Column:
    """Check that the rating is not null, NaN or infinite. Never evaluates to null."""
    return expr(_HAS_RATING)


def is_valid_rating() -> Column:
    """Check that a row has both ids and a finite rating. Never null, so its negation selects all invalid rows."""
    return expr(f"user_id IS NOT NULL AND item_id IS NOT NULL AND {_HAS_RATING}")


def round_score(score: Column | str) -> Column:
    """Round a score to ranking precision. Floating-point arithmetic is much cheaper here than decimal rounding."""
    scale = 10.0**SCORE_DECIMALS
    return rint(_to_column(score) * scale) / scale


def score_desc_order(
    score: Column | str, tiebreak_col: str = "item_id"
) -> list[Column]:
    """Return sort keys for descending score, breaking ties by ascending ``tiebreak_col``."""
    return [round_score(score).desc(), asc(tiebreak_col)]


def shrunk_mean(value: Column | str, lam: float) -> Column:
    """Aggregate to a regularized mean, shrunk towards zero by ``lam`` pseudo-observations of zero."""
    return F.sum(value) / (F.count(value) + float(lam))


def rmse(predicted: Column | str, actual: str = "rating") -> Column:
    """Aggregate to the root mean squared error, ignoring rows without a prediction."""
    error = col(actual) - _to_column(predicted)
    return sqrt(avg(error * error))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact seconds between two ``TIMESTAMP_NTZ`` values.

    Unlike ``timestampdiff``, this is independent of the session time zone.
    """
    return (
        (_to_column(end) - _to_column(start))
        .cast("interval second")
        .cast("decimal(18, 6)")
    )


def epoch_micros(timestamp_col: str) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` column to epoch microseconds, independent of the session time zone."""
    return expr(
        f"(`{timestamp_col}` - TIMESTAMP_NTZ '1970-01-01 00:00:00') div INTERVAL '0.000001' SECOND"
    )


def from_epoch_micros(micros_col: str) -> Column:
    """Convert epoch microseconds to ``TIMESTAMP_NTZ``. Inverse of :func:`epoch_micros`."""
    return expr(
        f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + INTERVAL '0.000001' SECOND * `{micros_col}`"
    )


def clip_to_scale(predicted: Column) -> Column:
    """Clip a prediction to the range of the rating scale."""
    min_rating = STAR_VALUES[0]
    max_rating = STAR_VALUES[-1]
    return (
        when(predicted < min_rating, min_rating)
        .when(predicted > max_rating, max_rating)
        .otherwise(predicted)
    )


def hashed_uniform(*columns: str) -> Column:
    """Hash the columns' values to a deterministic pseudo-random number between 0 and 1."""
    return xxhash64(*columns) / 2.0**64 + 0.5


def power_bucket(count: Column | str, base: int) -> Column:
    """Round a positive count down to a power of ``base``. Counts digits to avoid rounding errors in logarithms."""
    num_digits = length(conv(count, 10, base))
    return F.pow(lit(base), num_digits - 1).cast("bigint")
