"""End-to-end study pipeline, from raw input files to saved splits, tuned models, scores and a report."""

import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_position, bit_xor, col, expr, lit, xxhash64

from starcast.functions.ratings import RATING_COLUMNS
from starcast.operators import exhibits
from starcast.operators.catalog import deduplicate_items, get_rated_titles
from starcast.operators.effects import ItemTotals, fit_effects
from starcast.operators.skew import lookup_join
from starcast.operators.splits import (
    TEST_DRAW,
    VALIDATION_DRAW,
    SampleSpec,
    Splits,
    split_ratings,
)
from starcast.operators.study import (
    METHODS,
    select_best_penalty,
    compare_models,
    error_curves,
    final_scores,
)
from starcast.operators.sweeps import PENALTIES, penalty_grid
from starcast.plans.ingest import archive_tables
from starcast.sources import text
from starcast.sources.archives import MEMBER_FOLDER, ArchiveFolder
from starcast.sources.filesystem import list_hidden_files
from starcast.sources.scratch import materialize, output_folder
from starcast.sources.store import (
    MissingTableError,
    SavedTables,
    load_tables,
    save_tables,
)
from starcast.sources.tables import read_history, read_table, small_table

__all__ = [
    "prepare_datasets",
    "full_analysis_run",
    "save_analysis",
    "build_report",
    "report_from_saved_results",
    "model_comparison",
    "final_validation",
    "run_study",
    "configured_study_run",
]

Stage = Callable[[SavedTables], Mapping[str, DataFrame]]

BY_SPLIT = {"splits": "split"}

SETTINGS_SCHEMA = (
    "validation_fraction double, validation_seed bigint, test_fraction double, test_seed bigint,"
    " penalties array<double>, min_ratings bigint"
)
SPLIT_ORDER = ["train", "test", "dropped", "validation"]
PROTOCOL_ORDER = ["tuned_on_test", "tuned_on_validation"]


def _build_split_tables(ratings: DataFrame, movies: DataFrame) -> dict[str, DataFrame]:
    return {
        "splits": split_ratings(ratings).labelled(),
        "titles": get_rated_titles(ratings, deduplicate_items(movies)),
    }


def _build_titled_split_tables(
    ratings: DataFrame, movies: DataFrame
) -> dict[str, DataFrame]:
    """Build the split tables with titles and genres, joined after splitting so they cannot affect the split."""
    tables = _build_split_tables(ratings, movies)
    enriched_df = lookup_join(
        tables["splits"], deduplicate_items(movies), "item_id", keys_of=ratings
    )
    return {
        **tables,
        "splits": enriched_df.select(
            "rating_id", *RATING_COLUMNS, "title", "genres", "split"
        ),
    }


def _build_curve_tables(saved: SavedTables) -> dict[str, DataFrame]:
    return {"tuning_curves": error_curves(Splits.of(saved["splits"]))}


def _build_model_tables(saved: SavedTables) -> dict[str, DataFrame]:
    curves_df = saved["tuning_curves"]
    model = fit_effects(
        Splits.of(saved["splits"]).train(),
        select_best_penalty(curves_df.filter("curve = 'item_user'")),
    )
    return {**model.tables(), "scores": compare_models(curves_df)}


def _build_report_tables(saved: SavedTables) -> dict[str, DataFrame]:
    totals = ItemTotals.load(saved)
    return {
        "item_effect_histogram": exhibits.item_effect_bins(totals),
        "user_mean_histogram": exhibits.user_mean_bins(
            Splits.of(saved["splits"]).train()
        ),
        "shrinkage": exhibits.shrinkage(totals),
        "top_items": exhibits.get_top_items(totals, saved["titles"]),
    }


def _run_stages(
    saved: SavedTables, stages: Mapping[str, Stage], input_id: str
) -> SavedTables:
    """Run the pending stages for this input, committing each stage's output together with its completion marker."""
    if saved.notes.get("input") != input_id:
        saved = saved.emptied()
    completed_stages = saved.notes.get("finished", [])
    for name, stage in stages.items():
        if name not in completed_stages:
            completed_stages = [*completed_stages, name]
            saved = saved.update(
                stage(saved),
                partition_by=BY_SPLIT,
                notes={"input": input_id, "finished": completed_stages},
            )
    return saved


def prepare_datasets(
    spark: SparkSession, rating_dir: str, movie_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse raw rating and movie files into train, test and validation sets enriched with movie titles.

    Saves ``splits`` (partitioned by split), the ``titles`` of the rated items and the rejected lines.
    """
    rating_lines_df = text.read_lines(spark, rating_dir)
    movie_lines_df = text.read_lines(spark, movie_dir)
    ratings = materialize(
        text.accepted_ratings(rating_lines_df).select(*RATING_COLUMNS)
    )
    tables = {
        **_build_titled_split_tables(ratings, text.accepted_movies(movie_lines_df)),
        "rejected_rating_lines": text.rejected_rating_lines(rating_lines_df),
        "rejected_movie_lines": text.rejected_movie_lines(movie_lines_df),
        "skipped_files": list_hidden_files(spark, rating_dir, movie_dir),
    }
    return save_tables(
        spark, output_folder(spark, output_dir, "datasets"), tables, BY_SPLIT
    )["splits"]


def full_analysis_run(
    spark: SparkSession,
    archive_dir: str,
    output_dir: str | None = None,
    member_folder: str = MEMBER_FOLDER,
) -> DataFrame:
    """Run the study on a folder of zipped exports, save the results, and return the table of model errors.

    A rerun on the same output folder resumes after the last completed stage. If the names, sizes or
    modification times of the archives have changed, it restarts from the first stage.
    """
    archives = ArchiveFolder.open(spark, archive_dir)
    listing_checksum = archives.files.agg(
        bit_xor(xxhash64("file_name", "length", "modified_at"))
    ).first()[0]
    stages = {
        "ingest": lambda saved: archive_tables(archives, member_folder),
        "split": lambda saved: _build_titled_split_tables(
            saved["ratings"], saved["movies"]
        ),
        "tune": _build_curve_tables,
        "fit": _build_model_tables,
        "describe": _build_report_tables,
    }
    saved = load_tables(spark, output_folder(spark, output_dir, "study"))
    input_id = f"'{member_folder}' in {archives.names().count()} files with digest {listing_checksum}"
    return _run_stages(saved, stages, input_id)["scores"]


def save_analysis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the stored ratings, tune and fit the models, save the report's input tables, and return the scores."""
    ratings = read_history(spark, data_dir)
    movies = read_table(spark, data_dir, "movies")
    stages = {
        "split": lambda saved: _build_split_tables(ratings, movies),
        "tune": _build_curve_tables,
        "fit": _build_model_tables,
    }
    saved = load_tables(spark, output_folder(spark, output_dir, "study"))
    return _run_stages(saved, stages, uuid.uuid4().hex)["scores"]


def build_report(spark: SparkSession, results_dir: str) -> DataFrame:
    """Build the report from a saved study without refitting, and save it with the shrinkage table in ``results_dir``.

    Returns one row per reported value, with columns ``section, position, label, value, n``.
    """
    saved = load_tables(spark, results_dir)
    if "fit" not in saved.notes.get("finished", []):
        raise MissingTableError(
            f"{results_dir} holds no finished study: its effects and scores are not saved yet"
        )
    report_tables = _build_report_tables(saved)

    def build_section(
        name: str,
        df: DataFrame,
        position: Column,
        label: Column,
        value: Column,
        count_col: str = "n",
    ) -> DataFrame:
        section_df = df.select(
            lit(name), position.cast("int"), label.cast("string"), value, count_col
        )
        return section_df.toDF("section", "position", "label", "value", "n")

    method_position = array_position(
        lit([method for method, _, _ in METHODS]), col("method")
    )
    sections = [
        build_section("mean", saved["mean"], lit(1), lit(None), col("mu")),
        build_section(
            "scores",
            saved["scores"],
            method_position,
            col("method"),
            col("rmse"),
            "n_scored",
        ),
        *(
            build_section(
                name,
                report_tables[name],
                col("bin"),
                lit(None),
                expr("(lower + upper) / 2"),
            )
            for name in ("item_effect_histogram", "user_mean_histogram")
        ),
        build_section(
            "top_items",
            report_tables["top_items"],
            col("rank"),
            col("title"),
            col("b_i"),
        ),
    ]
    return saved.update(
        {
            "report": reduce(DataFrame.unionByName, sections),
            "shrinkage": report_tables["shrinkage"],
        }
    )["report"]


def report_from_saved_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Analyse the stored ratings, save the results, and build the report from the saved tables."""
    results_dir = output_folder(spark, output_dir, "study")
    save_analysis(spark, data_dir, results_dir)
    return build_report(spark, results_dir)


def model_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save and return the holdout RMSE of six models, from the global-mean baseline to the final tuned model."""
    scores_df = compare_models(
        error_curves(split_ratings(read_history(spark, data_dir)))
    )
    return save_tables(
        spark,
        output_folder(spark, output_dir, "model-comparison"),
        {"scores": scores_df},
    )["scores"]


def final_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the final model on the validation set, using both the validation-tuned and test-tuned penalties."""
    return final_scores(error_curves(split_ratings(read_history(spark, data_dir))))


def _build_study_results(saved: SavedTables, penalties: list[float]) -> DataFrame:
    def build_section(
        name: str, df: DataFrame, position: Column, *exprs: str
    ) -> DataFrame:
        return df.select(
            lit(name).alias("section"),
            position.cast("int").alias("position"),
            *map(expr, exprs),
        )

    def get_position(ordered_values: list, column: str) -> Column:
        return array_position(lit(ordered_values), col(column))

    zero_counts_df = small_table(
        saved.spark, [(name, 0) for name in SPLIT_ORDER], "split string, n bigint"
    )
    split_counts_df = (
        saved["splits"]
        .selectExpr("split", "1L AS n")
        .union(zero_counts_df)
        .groupBy("split")
        .agg(expr("sum(n) n"))
    )
    curves_df = saved["tuning_curves"]
    error_exprs = ("lam", "rmse AS value", "n_scored AS n")
    sections = [
        build_section(
            "curve",
            curves_df.filter("curve = 'item_user'"),
            get_position(penalties, "lam"),
            *error_exprs,
        ),
        build_section(
            "final",
            final_scores(curves_df),
            get_position(PROTOCOL_ORDER, "protocol"),
            *error_exprs,
        ),
        build_section(
            "splits", split_counts_df, get_position(SPLIT_ORDER, "split"), "n"
        ),
        build_section(
            "active_users",
            saved["active_user_histogram"],
            col("bin"),
            "(lower + upper) / 2 AS value",
            "n",
        ),
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), sections)


def run_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    validation_fraction: float = VALIDATION_DRAW.fraction,
    validation_seed: int = VALIDATION_DRAW.seed,
    test_fraction: float = TEST_DRAW.fraction,
    test_seed: int = TEST_DRAW.seed,
    penalties: Sequence[float] = PENALTIES,
    min_ratings: int = exhibits.ACTIVE_USER_RATINGS,
) -> DataFrame:
    """Run the study with custom holdouts and penalties, and save the ``settings`` table alongside the outputs.

    Returns ``section, position, lam, value, n``: the split sizes, the test error for each penalty, the final
    validation errors, and a histogram of mean training ratings for users with at least ``min_ratings`` of them. Any
    previous output in the folder is superseded, so stale results from other settings are never returned.
    """
    if not penalties or min(penalties) < 0:
        raise ValueError(
            "the study needs at least one penalty, and none may be negative"
        )
    penalties = sorted(set(map(float, penalties)))
    sample_specs = SampleSpec(validation_fraction, validation_seed), SampleSpec(
        test_fraction, test_seed
    )
    splits = split_ratings(read_history(spark, data_dir), *sample_specs)
    settings = (
        validation_fraction,
        validation_seed,
        test_fraction,
        test_seed,
        penalties,
        min_ratings,
    )
    tables = {
        "settings": small_table(spark, [settings], SETTINGS_SCHEMA),
        "splits": splits.labelled(),
        "tuning_curves": error_curves(splits, penalties),
        "active_user_histogram": exhibits.user_mean_bins(
            splits.train(), min_ratings=min_ratings, min_users=1
        ),
    }
    saved = save_tables(
        spark, output_folder(spark, output_dir, "study"), tables, BY_SPLIT
    )
    return saved.update({"results": _build_study_results(saved, penalties)})["results"]


def configured_study_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the study as a sensitivity check, with smaller holdouts, different seeds and penalties up to 15."""
    split_config = {
        "validation_fraction": 0.07,
        "validation_seed": 7,
        "test_fraction": 0.15,
        "test_seed": 11,
    }
    return run_study(
        spark,
        data_dir,
        output_dir,
        **split_config,
        penalties=penalty_grid(0.5, 15, 0.5),
    )
