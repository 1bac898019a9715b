"""Tests for the CLI and for resuming an interrupted full analysis run."""

import logging

import pytest

from tarmac import cli
from tarmac.plans import full_run, full_run_sql, samples, summaries_sql
from tests import made_up
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.interrupting import stopped_before_publishing
from tests.made_up import HEADER, make_noiseless_flights, line


@pytest.fixture(autouse=True)
def restore_log_level(caplog):
    caplog.set_level(logging.NOTSET, "tarmac")


def test_full_analysis_end_to_end_from_compressed_files(spark, tmp_path, capsys):
    lines = [HEADER, *(line(**record) for record in make_noiseless_flights())]
    source = made_up.write_text_files(tmp_path / "in", {"2008.csv.bz2": lines})
    cli.main(["full_analysis_run", source, "--output", str(tmp_path / "out")])

    assert "origin_subset_to_single_file|    28" in capsys.readouterr().out
    [subset_file] = (tmp_path / "out" / "origin_subset_to_single_file").glob("part-*")
    assert sorted(subset_file.read_text().splitlines()) == sorted(lines[1:])
    fit_df = spark.read.parquet(
        str(tmp_path / "out" / "delay_regression_least_squares")
    )
    assert_same_rows(fit_df.filter("term = 'distance'"), [("distance", 2.0, 28)])


@pytest.mark.parametrize("stop_at", ["origin_subset_to_text", "*_delays", "*_descent"])
def test_resumed_analysis_preserves_completed_outputs(
    spark, odd_tables, tmp_path, stop_at
):
    with stopped_before_publishing(stop_at):
        full_run.full_analysis_run(spark, odd_tables, str(tmp_path))
    completed_files = set(tmp_path.glob("[!_]*/part-*"))
    assert completed_files and not list(tmp_path.glob(stop_at))

    row_counts_df = full_run.full_analysis_run(spark, odd_tables, str(tmp_path))
    assert completed_files < set(tmp_path.glob("[!_]*/part-*"))
    assert_matches_sql(row_counts_df, odd_tables, full_run_sql.RESULT_ROW_COUNTS)
    medians_df = spark.read.parquet(str(tmp_path / "route_month_median_delays"))
    assert_matches_sql(medians_df, odd_tables, summaries_sql.ROUTE_MONTH_MEDIAN_DELAYS)


def test_analysis_rejects_output_dir_from_run_with_different_arguments(
    spark, odd_tables, tmp_path
):
    full_run.full_analysis_run(spark, odd_tables, str(tmp_path))
    for source, airport in [(odd_tables, "QZX"), (f"{odd_tables}-other", "SFO")]:
        with pytest.raises(ValueError, match="another run"):
            full_run.full_analysis_run(spark, source, str(tmp_path), airport)


def test_share_estimate_accepts_sampling_options(spark, odd_tables, tmp_path):
    output = str(tmp_path / "estimate")
    cli.main(
        [
            "sampled_share_estimate",
            odd_tables,
            "--chance=0.5",
            "--seed=3",
            "--save",
            output,
        ]
    )
    expected_df = samples.sampled_share_estimate(spark, odd_tables, chance=0.5, seed=3)
    assert_same_rows(spark.read.parquet(output), expected_df)


@pytest.mark.parametrize(
    ("arguments", "expected"),
    [
        ("sampled_share_estimate in", {"chance": 0.1, "seed": 0}),
        (
            "strict_file_validation in --fail-on-bad",
            {"fail_on_bad": True, "output": None},
        ),
        (
            "wide_lasso_path in --penalties 2 0.5 --width 9",
            {"penalties": [2, 0.5], "width": 9},
        ),
        (
            "stream_regression in --files-per-batch 3",
            {"files_per_batch": 3, "interval": None},
        ),
    ],
)
def test_job_parameters_map_to_cli_options(arguments, expected):
    assert (
        expected.items()
        <= vars(cli.build_parser().parse_args(arguments.split())).items()
    )


def test_help_lists_jobs_and_excludes_helpers():
    help_text = cli.build_parser().format_help()
    assert (
        "route_month_median_delays" in help_text and "stream_score_reports" in help_text
    )
    assert not {"delay_totals", "descent_fit", "raw_lines"} & cli.discover_jobs().keys()
