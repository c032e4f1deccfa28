"""Cold-start checks: whether a row's user and item each appear in a training set, not necessarily as a pair."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from starcast.operators.skew import join_items_and_users


def _seen(train_df: DataFrame, entity: str) -> DataFrame:
    return (
        train_df.select(f"{entity}_id")
        .distinct()
        .withColumn(f"seen_{entity}", lit(True))
    )


def filter_known_ids(df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Keep the rows whose user and item both appear in ``train_df``."""
    return join_items_and_users(
        df, _seen(train_df, "item"), _seen(train_df, "user"), "left_semi"
    )


def flag_new_ids(df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Add ``new_user`` and ``new_item`` flags, true where the id does not appear in ``train_df``."""
    flagged_df = join_items_and_users(
        df, _seen(train_df, "item"), _seen(train_df, "user")
    )
    return flagged_df.selectExpr(
        *df.columns, "seen_user IS NULL AS new_user", "seen_item IS NULL AS new_item"
    )
