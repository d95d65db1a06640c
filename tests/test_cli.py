"""Tests for the command-line interface."""

from datetime import date

import pytest

from demandlab.cli import build_parser, discover_jobs, main


def test_all_jobs_are_documented_and_listed_in_help(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and job.__doc__ for name, job in discover_jobs().items()
    )
    assert "read_service_model" not in help_text


def test_option_types_are_inferred_from_job_signature():
    command = (
        "apply_demand_models in --output out --cutoff 2024-05-01 --learning-rate 0.5"
    )
    args = build_parser(discover_jobs()).parse_args(command.split())
    assert (args.output, args.cutoff, args.learning_rate) == (
        "out",
        date(2024, 5, 1),
        0.5,
    )


def test_runs_job_and_writes_result(spark, small_dir, tmp_path):
    result_path = f"{tmp_path}/curve"
    main(
        [
            "boosting_learning_curve",
            small_dir,
            "--n-trees",
            "2",
            "--result",
            result_path,
        ]
    )
    assert {row.n_trees for row in spark.read.parquet(result_path).collect()} == {
        0,
        1,
        2,
    }
