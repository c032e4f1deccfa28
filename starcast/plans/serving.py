"""Jobs that train, save, refresh and score with the additive model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from starcast.functions.ratings import RATING_COLUMNS
from starcast.operators.effects import (
    DEFAULT_PENALTY,
    EffectModel,
    ItemTotals,
    add_item_sums,
    fit_effects,
    aggregate_item_totals,
)
from starcast.operators.splits import split_ratings
from starcast.operators.study import select_best_penalty, penalty_curve
from starcast.sources.scratch import (
    materialize,
    materialize_with_metrics,
    output_folder,
)
from starcast.sources.store import SavedTables, load_tables, save_tables
from starcast.sources.tables import read_events, read_history, read_table

__all__ = [
    "train_and_save_model",
    "score_requests",
    "score_with_saved_model",
    "refresh_saved_model",
]


def train_and_save_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune the penalty on the test set, refit on all development data, and save the model with its tuning curve.

    Returns the global mean and all effects, read back from the saved model.
    """
    splits = split_ratings(read_history(spark, data_dir))
    curve_df = materialize(penalty_curve(splits.train(), splits.drawn()))
    tables = {
        **fit_effects(splits.dev, select_best_penalty(curve_df)).tables(),
        "tuning_curve": curve_df,
    }
    model = EffectModel.load(
        save_tables(spark, output_folder(spark, output_dir, "model"), tables)
    )
    return model.parameters().withColumn("lam", lit(model.lam))


def score_requests(
    spark: SparkSession, data_dir: str, model_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score all requests with a saved model, without refitting, and save the ``predictions`` table.

    ``pred`` is null for an unknown user or movie; ``fallback_pred`` treats the missing effect as 0.
    """
    scored_df = EffectModel.load(load_tables(spark, model_dir)).score(
        read_table(spark, data_dir, "score_requests")
    )
    tables = {
        "predictions": scored_df.select(
            "request_id", "user_id", "item_id", "pred", "fallback_pred"
        )
    }
    return load_tables(spark, output_folder(spark, output_dir, "predictions")).update(
        tables
    )["predictions"]


def score_with_saved_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lam: float = DEFAULT_PENALTY,
) -> DataFrame:
    """Fit a model on the full history, save it, and score all requests with the saved model."""
    model_dir = output_folder(spark, output_dir, "scoring")
    save_tables(
        spark, model_dir, fit_effects(read_history(spark, data_dir), lam).tables()
    )
    return score_requests(spark, data_dir, model_dir, model_dir)


def refresh_model(
    saved: SavedTables, history_df: DataFrame, events_df: DataFrame
) -> SavedTables:
    """Save a new model version that includes the unprocessed events. Nothing is saved if there are none.

    The result is equivalent to a full refit on the history and all events processed so far. If the saved model is
    known to cover the earlier ratings, its item totals are updated incrementally. Every user effect depends on the
    new item effects, so recomputing them requires one pass over the ratings.
    """
    processed_events_df = (
        saved["absorbed_events"] if "absorbed_events" in saved else events_df.limit(0)
    )
    new_events_df = events_df.join(
        processed_events_df.select("event_id"), "event_id", "left_anti"
    )
    new_events_df, metrics = materialize_with_metrics(new_events_df, n=count("*"))
    if not metrics["n"]:
        return saved
    previous_totals_df = (
        ItemTotals.load(saved).table
        if saved.notes.get("covers_history")
        else aggregate_item_totals(history_df)
    )
    totals = ItemTotals.store(
        add_item_sums(
            previous_totals_df.unionByName(aggregate_item_totals(new_events_df))
        )
    )
    ratings_df = history_df.unionByName(
        processed_events_df.unionByName(new_events_df).select(*RATING_COLUMNS)
    )
    model = fit_effects(ratings_df, saved["penalty"].first().lam, totals)
    metadata = {"covers_history": True, "refreshed_from": saved.version}
    return saved.update(
        model.tables(), append={"absorbed_events": new_events_df}, notes=metadata
    )


def refresh_saved_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh a saved model from the event feed and return each parameter before and after its latest refresh.

    An empty folder is initialized with a model fitted on the history. Earlier versions can still be loaded.
    """
    history_df = read_history(spark, data_dir)
    saved = load_tables(spark, output_folder(spark, output_dir, "model"))
    if "mean" not in saved:
        saved = saved.update(
            fit_effects(history_df).tables(), notes={"covers_history": True}
        )
    saved = refresh_model(saved, history_df, read_events(spark, data_dir))
    previous_tables = load_tables(
        spark, saved.folder, saved.notes.get("refreshed_from", saved.version)
    )
    old_params_df = (
        EffectModel.load(previous_tables)
        .parameters()
        .selectExpr("kind", "id", "value AS old_value")
    )
    changes_df = (
        EffectModel.load(saved).parameters().join(old_params_df, ["kind", "id"], "left")
    )
    return changes_df.selectExpr("kind", "id", "n", "old_value", "value AS new_value")
