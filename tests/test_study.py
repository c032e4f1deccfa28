"""End-to-end job tests, run on files generated from the raw line tables."""

from itertools import groupby

import pytest

from starcast.__main__ import all_jobs, build_parser, main
from starcast.plans import study
from starcast.plans.shared_sql import PARSED_MOVIES_CTE, PARSED_RATINGS_CTE
from starcast.plans.splits_sql import NESTED_SPLIT
from starcast.plans.study_sql import MODEL_COMPARISON, REPORT_FROM_SAVED_RESULTS
from starcast.sources.store import MissingTableError, load_tables
from tests.samples import MOVIES_MEMBER, RATINGS_MEMBER, build_zip_bytes
from tests.support import assert_same_rows, run_sql, write_tables


def read_file_contents(data_dir, table_name):
    lines = run_sql(data_dir, f"SELECT * FROM {table_name} ORDER BY ALL").to_pylist()
    lines_by_file = groupby(lines, key=lambda line: line["file_name"])
    return {
        file_name: "".join(line["line_text"] + "\n" for line in file_lines)
        for file_name, file_lines in lines_by_file
    }


@pytest.fixture(scope="module")
def parsed_dir(data_dir, tmp_path_factory):
    """Parse the valid raw lines into ratings and movies input tables and return their directory."""
    ratings_sql = f"WITH {PARSED_RATINGS_CTE} SELECT user_id, item_id, rating, rated_at FROM parsed_ratings WHERE accepted"
    movies_sql = (
        f"WITH {PARSED_MOVIES_CTE} SELECT item_id, title, genres FROM parsed_movies"
    )
    output_dir = tmp_path_factory.mktemp("parsed")
    return write_tables(
        output_dir,
        ratings=run_sql(data_dir, ratings_sql),
        movies=run_sql(data_dir, movies_sql),
    )


def test_prepared_datasets_match_split_of_parsed_lines(
    spark, data_dir, parsed_dir, tmp_path
):
    for table_name in ("rating_lines", "movie_lines"):
        (tmp_path / table_name).mkdir()
        for file_name, text in read_file_contents(data_dir, table_name).items():
            (tmp_path / table_name / file_name).write_text(text, encoding="utf-8")
    prepared_df = study.prepare_datasets(
        spark, str(tmp_path / "rating_lines"), str(tmp_path / "movie_lines")
    )
    expected_sql = f"""
        SELECT rating_id, user_id, item_id, rating, rated_at, title, genres, split FROM ({NESTED_SPLIT})
        LEFT JOIN (SELECT DISTINCT ON (item_id) * FROM movies ORDER BY ALL) USING (item_id)"""
    assert_same_rows(prepared_df, run_sql(parsed_dir, expected_sql))


def test_interrupted_study_resumes_without_rerunning_completed_stages(
    spark, data_dir, parsed_dir, tmp_path, monkeypatch
):
    source_dir = tmp_path / "archives"
    results_dir = str(tmp_path / "results")
    source_dir.mkdir()
    for table_name, member in (
        ("rating_lines", RATINGS_MEMBER),
        ("movie_lines", MOVIES_MEMBER),
    ):
        for file_name, text in read_file_contents(data_dir, table_name).items():
            (source_dir / f"{file_name}.zip").write_bytes(
                build_zip_bytes({member: text})
            )

    def raise_interrupted(*args):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(study, "error_curves", raise_interrupted)
        study.full_analysis_run(spark, str(source_dir), results_dir)
    with pytest.raises(MissingTableError, match="no finished study"):
        study.build_report(spark, results_dir)

    monkeypatch.setattr(study, "archive_tables", raise_interrupted)
    monkeypatch.setattr(study, "split_ratings", raise_interrupted)
    assert_same_rows(
        study.full_analysis_run(spark, str(source_dir), results_dir),
        run_sql(parsed_dir, MODEL_COMPARISON),
    )
    report_tables = {
        "item_effect_histogram",
        "user_mean_histogram",
        "shrinkage",
        "top_items",
        "tuning_curves",
    }
    assert report_tables <= set(load_tables(spark, results_dir).entries)

    monkeypatch.setattr(study, "fit_effects", raise_interrupted)
    assert_same_rows(
        study.build_report(spark, results_dir),
        run_sql(parsed_dir, REPORT_FROM_SAVED_RESULTS),
    )

    (source_dir / "late.zip").write_bytes(
        build_zip_bytes({RATINGS_MEMBER: "1::2::3::4"})
    )
    with pytest.raises(InterruptedError):
        study.full_analysis_run(spark, str(source_dir), results_dir)


def test_cli_lists_and_runs_jobs(spark, data_dir, tmp_path, capsys):
    main([])
    job_listing = capsys.readouterr().out
    assert all(name in job_listing for name in all_jobs())
    main(["top_items", data_dir, "--k", "3", "--save-result", str(tmp_path / "best")])
    assert "title" in capsys.readouterr().out
    assert spark.read.parquet(str(tmp_path / "best")).count() == 3


def test_boolean_parameters_become_cli_flags():
    def job(spark, thorough: bool = True):
        """Stub job with one boolean option."""

    parse_args = build_parser({"job": job}).parse_args
    assert (
        parse_args(["job"]).thorough
        and not parse_args(["job", "--no-thorough"]).thorough
    )


def test_study_saves_cli_settings(spark, awkward_dir, tmp_path):
    main(
        [
            "run_study",
            awkward_dir,
            "--output-dir",
            str(tmp_path),
            "--test-seed",
            "5",
            "--penalties",
            "2",
            "0.5",
        ]
    )
    saved_tables = load_tables(spark, str(tmp_path))
    assert tuple(saved_tables["settings"].first()) == (0.1, 1, 0.2, 5, [0.5, 2.0], 100)
    assert sorted(
        row[1:3]
        for row in saved_tables["results"].filter("section = 'curve'").collect()
    ) == [(1, 0.5), (2, 2.0)]
