"""Model promotion: replace the live model only if a candidate outperforms it on the latest ratings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, xxhash64, zeroifnull

from starcast.functions.ratings import RATING_COLUMNS, SCORE_DECIMALS, round_score, rmse
from starcast.operators.effects import EffectModel, fit_effects
from starcast.operators.sweeps import PENALTIES, fit_grid
from starcast.sources.scratch import materialize_with_metrics, output_folder
from starcast.sources.store import load_tables, save_tables
from starcast.sources.tables import read_events, read_history, small_table

__all__ = ["retrain_and_promote"]

CANDIDATE_FOLDER = "candidate"
COMPARISON_SCHEMA = "model string, lam double, n_fitted bigint, n_scored bigint, rmse double, is_live boolean"


def _checksum(rows: DataFrame) -> Column:
    """Return an aggregate expression for an order-independent checksum of the rows."""
    return F.sum(xxhash64(*rows.columns).cast("decimal(38, 0)")).cast("string")


def _tune_penalty(train_df: DataFrame, tuning_df: DataFrame) -> float:
    """Return the penalty with the lowest RMSE on all tuning rows, treating missing terms as 0.

    Returns the smallest penalty if the tuning set is empty.
    """
    grid_fit = fit_grid(train_df)
    errors_df = grid_fit.attach(tuning_df).agg(
        *(round_score(rmse(zeroifnull(grid_fit.prediction(lam)))) for lam in PENALTIES)
    )
    return min(zip((error or 0.0 for error in errors_df.first()), PENALTIES))[1]


def retrain_and_promote(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retrain with the event feed and promote the candidate if it outperforms the deployed model on the latest week.

    The penalty is tuned on the preceding week. The latest version in the output folder is always the live model; an
    empty folder is initialized with a model fitted on the history. Replaced models remain as earlier versions, and
    every candidate is versioned in the ``candidate`` subfolder. The promotion and its ``comparison`` table are
    committed atomically. The job is idempotent: a rerun on the same input only returns that table.
    """
    history_df, events_df = read_history(spark, data_dir), read_events(spark, data_dir)
    events_df, feed_metrics = materialize_with_metrics(
        events_df,
        latest=F.max("received_at").cast("string"),
        digest=_checksum(events_df),
    )
    input_id = f"history {history_df.agg(_checksum(history_df)).first()[0]}, feed {feed_metrics['digest']}"
    saved = load_tables(spark, output_folder(spark, output_dir, "model"))
    if saved.notes.get("compared_on") == input_id:
        return saved["comparison"]
    if "mean" not in saved:
        saved = saved.update(fit_effects(history_df).tables())

    def is_older_than(days: int) -> Column:
        return col("received_at") <= lit(feed_metrics["latest"]).cast(
            "timestamp_ntz"
        ) - expr(f"INTERVAL {days} DAYS")

    def get_training_ratings(cutoff_days: int) -> DataFrame:
        return history_df.unionByName(
            events_df.filter(is_older_than(cutoff_days)).select(*RATING_COLUMNS)
        )

    lam = _tune_penalty(
        get_training_ratings(14),
        events_df.filter(is_older_than(7) & ~is_older_than(14)),
    )
    saved_candidate = save_tables(
        spark,
        f"{saved.folder}/{CANDIDATE_FOLDER}",
        fit_effects(get_training_ratings(7), lam).tables(),
    )
    models = {
        "deployed": EffectModel.load(saved),
        "candidate": EffectModel.load(saved_candidate),
    }
    is_holdout = ~is_older_than(7)
    metric_exprs = count("*"), rmse(zeroifnull("fallback_pred"))
    scores = {
        name: model.score(events_df.filter(is_holdout)).agg(*metric_exprs).first()
        for name, model in models.items()
    }
    live_name = min(
        models, key=lambda name: round(scores[name][1] or 0.0, SCORE_DECIMALS)
    )

    comparison_rows = [
        (name, model.lam, model.n, *scores[name], name == live_name)
        for name, model in models.items()
    ]
    tables = {"comparison": small_table(spark, comparison_rows, COMPARISON_SCHEMA)}
    metadata = {"compared_on": input_id}
    saved_candidate.update(tables)
    if live_name == "candidate":
        tables |= {
            **models[live_name].tables(),
            "absorbed_events": events_df.filter(~is_holdout),
        }
        metadata["covers_history"] = True
    return saved.update(tables, notes=metadata)["comparison"]
